from tidewater.llm.exact_duplicates import exact_duplicates

SCHEMA = "doc_id long, text string, keep_id string"


def results(spark, rows, **options):
    found = exact_duplicates(spark.createDataFrame(rows, SCHEMA), **options).collect()
    return sorted(found, key=lambda r: (r.doc_id is None, r.doc_id or 0))


def test_largest_id_stays_and_only_ascii_is_folded(spark):
    rows = [(1, "Some TEXT", "x"), (2, "some text", "x"), (3, "some texT", None), (4, "É", ""), (5, "é", "")]
    found = results(spark, rows)
    assert [(r.doc_id, r.keep_id, r.group_size, r.kept) for r in found] == [
        (1, 3, 3, False), (2, 3, 3, False), (3, 3, 3, True), (4, 4, 1, True), (5, 5, 1, True),
    ]


def test_equal_lengths_and_prefixes_are_not_enough(spark):
    start = "a" * 5000
    found = results(spark, [(1, start + "b", ""), (2, start + "c", ""), (3, start + "B", "")])
    assert [r.keep_id for r in found] == [3, 2, 3]


def test_null_empty_and_repeated_rows(spark):
    found = results(spark, [(1, None, ""), (2, "", ""), (7, "x", ""), (7, "x", ""), (None, "x", "")], digest_all=True)
    assert [(r.doc_id, r.keep_id, r.group_size, r.kept) for r in found] == [
        (1, 2, 2, False), (2, 2, 2, True), (7, 7, 3, True), (7, 7, 3, True), (None, 7, 3, False),
    ]
    assert found[0].text_sha256 == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"


def test_digests_only_where_a_copy_is_possible(spark):
    found = results(spark, [(1, "alone", ""), (2, "twice!", ""), (3, "Twice!", "")])
    assert [r.text_sha256 is None for r in found] == [True, False, False]


def test_empty_table(spark):
    assert results(spark, []) == []
