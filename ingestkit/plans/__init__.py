"""End-to-end loader jobs: from landed records or bodies to the keyed users table."""
