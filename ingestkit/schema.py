"""Column lists and schemas shared by the jobs."""

from __future__ import annotations

from pyspark.sql import types as T

# The ten profile fields of a user record, in producer order.
PROFILE_FIELDS = [
    "id",
    "firstName",
    "lastName",
    "username",
    "company",
    "birthdate",
    "streetAddress",
    "city",
    "state",
    "zip",
]

# The twelve columns of the users table: profile fields plus the two
# timestamps the loader sets.
USER_COLUMNS = PROFILE_FIELDS + ["createdAt", "lastLogin"]

# Provenance columns carried by every landed record.
PROVENANCE_COLUMNS = ["file_path", "line_no", "landed_at"]

RECORD_COLUMNS = USER_COLUMNS + PROVENANCE_COLUMNS

USER_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in USER_COLUMNS])

RECORD_SCHEMA = T.StructType(
    list(USER_SCHEMA.fields)
    + [
        T.StructField("file_path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

NOTIFICATION_RECORD = T.StructType(
    [
        T.StructField("eventName", T.StringType()),
        T.StructField("eventTime", T.StringType()),
        T.StructField(
            "s3",
            T.StructType(
                [
                    T.StructField("bucket", T.StructType([T.StructField("name", T.StringType())])),
                    T.StructField(
                        "object",
                        T.StructType(
                            [
                                T.StructField("key", T.StringType()),
                                T.StructField("size", T.LongType()),
                                T.StructField("sequencer", T.StringType()),
                            ]
                        ),
                    ),
                ]
            ),
        ),
    ]
)

NOTIFICATION_SCHEMA = T.StructType(
    [
        T.StructField("message_id", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("Records", T.ArrayType(NOTIFICATION_RECORD)),
    ]
)
