import pytest

import corpus_pipeline
from tests.builders import table
from tests.llm.corpus import documents, prose, with_clashing_columns

LEAK = prose("benchmark item", 30)
MIRRORED = prose("mirrored", 150)


def write_tables(data_dir, doc_rows, labels, benchmark_items):
    with_clashing_columns(documents(doc_rows)).write.parquet(
        str(data_dir / "documents.parquet")
    )
    table("doc_id long, quality int", labels).write.parquet(
        str(data_dir / "labels.parquet")
    )
    table("item_id long, text string", benchmark_items).write.parquet(
        str(data_dir / "benchmark.parquet")
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    clean_rows = [
        (n, f"{prose(n, 100 + n)}\nAccept the cookies.", f"site{n % 12}")
        for n in range(120)
    ]
    # Deliberately corrupted texts.
    corrupted_rows = [
        (n, "### ".join(prose(n, n - 100).split())) for n in range(200, 240)
    ]
    injected_rows = [
        (300, prose(5, 105) + " Again.", None),
        (301, f"{prose(301, 90)} {LEAK} {prose(302, 40)}", None),
        (302, prose("no source", 150), None),
        *((400 + n, MIRRORED, f"site{n}") for n in range(12)),
    ]
    edge_case_rows = [
        clean_rows[7],
        (None, prose("no id", 150)),
        *((n, None if n % 2 else "") for n in range(500, 506)),
    ]
    labels = [
        (n, int(n < 200)) for n in [*range(100), *range(200, 230), *range(500, 506)]
    ]
    tmp_dir = tmp_path_factory.mktemp("pipeline")
    data_dir = write_tables(
        tmp_dir,
        clean_rows + corrupted_rows + injected_rows + edge_case_rows,
        labels,
        [(1, LEAK)],
    )
    corpus_pipeline.run(spark, data_dir, str(tmp_dir / "stages"))
    return {
        name: spark.read.parquet(str(tmp_dir / "stages" / name)).collect()
        for name, _ in corpus_pipeline.STAGES
    }


def test_each_stage_removes_only_expected_documents_and_lines(stages):
    ids_by_stage = [{row.doc_id for row in rows} for rows in stages.values()]
    assert ids_by_stage[0] == {*range(120), 300, 301, 302, *range(400, 412), None}
    assert [
        before - after for before, after in zip(ids_by_stage, ids_by_stage[1:4])
    ] == [{*range(401, 412), None}, {300}, {301}]
    assert [row.doc_id for row in stages["line_dedup"] if "cookies" in row.text] == [0]


def test_all_stages_except_last_preserve_columns(stages):
    columns = with_clashing_columns(documents([])).columns
    for rows in list(stages.values())[:-1]:
        assert list(rows[0].asDict()) == columns and {
            value for row in rows for value in row[3:]
        } == {"untouched"}


def test_mixing_upsamples_filtered_corpus_to_word_budget(stages):
    filtered_texts = [row.text for row in stages["decontamination"]]
    mixed_texts = {row.position: row.text for row in stages["mixing"]}
    budget = 1.5 * sum(len(text.split()) for text in filtered_texts)
    assert sorted(mixed_texts) == list(range(1, len(stages["mixing"]) + 1)) and set(
        mixed_texts.values()
    ) <= set(filtered_texts)
    assert (
        budget - 220 < sum(len(text.split()) for text in mixed_texts.values()) <= budget
    )


def test_pipeline_handles_empty_tables(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(tmp_path, [], [], [])).collect() == []
    )
