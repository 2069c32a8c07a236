"""Test line-level deduplication."""

from tests.llm.corpora import make_documents_df, add_placeholder_columns
from tests.support import collect_sorted_rows, settings
from venturelake.llm.lines import drop_repeated_lines

BANNER = "Subscribe to our newsletter"


def test_keeps_duplicate_line_only_in_document_with_highest_id(spark):
    short_line = "é" * 19
    min_length_line = "é" * 20
    accented_line = "Élan is not folded to lower case"
    rows = [
        (
            1,
            f"first\n \t{BANNER.upper()}\r\n{short_line}\n{min_length_line}\n{BANNER}\n{accented_line}\n",
        ),
        (2, f"{BANNER}\n{min_length_line}"),
        (3, f"{short_line}\n{accented_line}"),
        (
            9,
            f"{BANNER}\n{short_line}\n{min_length_line}\n{accented_line.lower()}\n{BANNER}",
        ),
    ]
    assert collect_sorted_rows(drop_repeated_lines(make_documents_df(spark, rows))) == [
        (1, f"first\n{short_line}\n{accented_line}\n", 7, 3),
        (2, "", 2, 2),
        (3, rows[2][1], 2, 0),
        (9, rows[3][1], 5, 0),
    ]


def test_duplicate_rows_and_null_ids_do_not_increase_document_frequency(spark):
    rows = [(1, BANNER), (1, BANNER), (2, f"{BANNER}\n{BANNER}"), (None, BANNER)]
    assert (
        collect_sorted_rows(
            drop_repeated_lines(make_documents_df(spark, rows)), "doc_id", "text"
        )
        == rows
    )


def test_edge_case_rows_and_column_name_collisions(spark):
    unique_lines = [f"line number {number} of a long text" for number in range(30_000)]
    long_text = "\n".join(f"{line}\n{BANNER}" for line in unique_lines)
    rows = [
        (1, f"{BANNER}\na"),
        (1, f"b\n{BANNER}"),
        (2, long_text),
        (3, BANNER),
        (4, None),
        (5, ""),
        (None, BANNER),
    ]
    result_df = drop_repeated_lines(
        add_placeholder_columns(
            make_documents_df(spark, rows), "loss", "version", "line", "a.b", "N_LINES"
        )
    )
    assert collect_sorted_rows(result_df, "doc_id", "text", "n_lines", "n_dropped") == [
        (1, "a", 2, 1),
        (1, "b", 2, 1),
        (2, "\n".join(unique_lines), 60_000, 30_000),
        (3, BANNER, 1, 0),
        (4, None, 1, 0),
        (5, "", 1, 0),
        (None, "", 1, 1),
    ]
    assert set(collect_sorted_rows(result_df, "loss", "version", "line", "`a.b`")) == {
        ("loss", "version", "line", "a.b")
    }


def test_deduplicates_line_shared_by_all_documents_without_broadcast(spark):
    docs_df = make_documents_df(
        spark, [(doc_id, f"{BANNER}\n{doc_id}") for doc_id in range(3_000)]
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        actual = collect_sorted_rows(drop_repeated_lines(docs_df), "doc_id", "text")
    assert actual == [(doc_id, str(doc_id)) for doc_id in range(2_999)] + [
        (2_999, f"{BANNER}\n2999")
    ]


def test_empty_table(spark):
    assert drop_repeated_lines(make_documents_df(spark)).collect() == []
