import pytest

from shelfscope.llm import near_duplicates


@pytest.fixture(scope="module")
def docs(spark):
    text = lambda name: " ".join(f"{name}{i}" for i in range(60))
    rows = [(1, text("a")), (None, text("a") + " more"), (None, text("b")), (None, text("c")), (None, text("c")),
            (None, text("c") + " more"), (None, None), (None, " "), (2, text("d"))]
    return spark.createDataFrame(rows, "doc_id long, text string").coalesce(2)


def test_documents_without_an_id_keep_one_of_each_text(docs):
    rows = near_duplicates.near_duplicates(docs).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in rows) == sorted(
        [(1, 1, True), (2, 2, True), (0, 1, False), (0, 0, True), (0, 0, True), (0, 0, False), (0, 0, False), (0, 0, True), (0, 0, True)])
    left = [(r.doc_id, (r.text or "")[:2]) for r in near_duplicates.without_near_duplicates(docs).collect()]
    assert sorted(left, key=str) == sorted([(1, "a0"), (2, "d0"), (None, "b0"), (None, "c0"), (None, ""), (None, " ")], key=str)
