import random

from ingestkit.llm.repeated_lines import delete_repeated_runs


def brute_force(rows, run=3):
    seen, out = set(), []
    for doc_id, text in sorted(rows):
        lines = text.split("\n")
        full = [i for i, line in enumerate(lines) if line.strip(" ")]
        gone = set()
        for a in range(len(full)):
            for n in range(1, run + 1):
                key = tuple(lines[i].strip(" ") for i in full[a:a + n])
                if len(key) == n and (n == run or len(" ".join(key).split()) > 50):
                    if key in seen:
                        gone.update(full[a:a + n])
                    seen.add(key)
        out.append((doc_id, "\n".join(x for i, x in enumerate(lines) if i not in gone), len(lines), len(gone)))
    return sorted(out)


def test_equals_brute_force(spark):
    draw = random.Random(6)
    rows = [(i, "\n".join(draw.choice(["a", "b", "c ", "d", "", "e", f"own {i} {k}"]) for k in range(draw.randrange(40)))) for i in range(150)]
    found = delete_repeated_runs(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, found.collect())) == brute_force(rows)


def test_long_runs_of_one_or_two_lines(spark):
    draw = random.Random(7)
    line = lambda n: " ".join(f"w{draw.randrange(99)}" for _ in range(n))
    pool = [line(n) for n in (20, 25, 26, 30, 50, 51, 136)]
    rows = [(i, "\n".join(draw.choice([*pool, "", f"own {i} {k}"]) for k in range(draw.choice([1, 2, 9])))) for i in range(120)]
    rows += [(200, pool[6]), (201, pool[4]), (202, f" {pool[5]} "), (203, f"{pool[1]}\n\n{pool[2]}"), (204, f"{pool[1]}\n\n{pool[2]}")]
    found = sorted(map(tuple, delete_repeated_runs(spark.createDataFrame(rows, "doc_id long, text string")).collect()))
    assert found == brute_force(rows)
    assert [r[3] for r in found if r[0] in (200, 201, 202, 204)] == [1, 0, 1, 2]


def test_odd_rows(spark):
    rows = [(1, None, 1), (2, "", 2), (None, "a\nb\nc", 3), (5, "a\nb\nc", 4), (5, "a\nb\nc", 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, gone int")
    found = sorted(map(str, delete_repeated_runs(docs).select("doc_id", "text", "n_removed").collect()))
    assert found == sorted(["Row(doc_id=1, text=None, n_removed=0)", "Row(doc_id=2, text='', n_removed=0)", "Row(doc_id=None, text='a\\nb\\nc', n_removed=0)"]
                           + ["Row(doc_id=5, text='', n_removed=3)"] * 2)
    assert delete_repeated_runs(docs.limit(0)).count() == 0


def test_blank_lines_with_carriage_returns_are_no_run(spark):
    text = "one\r\n\r\n\t\r\n \r\ntwo\r\n"
    docs = spark.createDataFrame([(1, text), (2, text.replace("one", "three"))], "doc_id long, text string")
    assert {r.n_removed for r in delete_repeated_runs(docs).collect()} == {0}
