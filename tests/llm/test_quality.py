from shelfscope.llm import quality


def test_long_notices_of_a_host_are_boilerplate(spark):
    notice = " ".join(f"notice{i}" for i in range(25))
    rows = [(i, f"{notice}\nown{i} text{i} here{i}", "host") for i in range(12)]
    rows += [(20 + i, f"{notice}\nown{i} text{i} here{i}", "other") for i in range(3)]
    got = quality.judged(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert {r.doc_id: (r.kept, r.boilerplate_words) for r in got} == {i: (i >= 20, 0 if i >= 20 else 25) for i, _, _ in rows}
