from __future__ import annotations

from itertools import accumulate

import corpus_pipeline
from starloom.llm.rows import stored
from tests.llm.support import (
    create_df,
    make_edge_case_documents,
    prose,
    add_conflicting_columns,
)
from tests.support import to_multiset

# The documents and benchmark item in this module are synthetic.
BENCHMARK_ITEM = prose("item", 30)


def write_reference_tables(spark, output_dir, labels, items) -> None:
    create_df(spark, labels, "doc_id bigint, quality int").write.parquet(
        f"{output_dir}/labels.parquet"
    )
    create_df(spark, items, "item_id bigint, text string").write.parquet(
        f"{output_dir}/benchmark.parquet"
    )


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean_rows = [
        (n, prose(n, 100), "en", ("books", "news", "web")[n % 3]) for n in range(300)
    ]
    bad_rows = [
        (400, prose(400, 100).replace(" ", "### "), "en", "web"),
        (401, prose(401, 100).replace(" ", "$$$ "), "en", "web"),
        (402, prose(7, 100), "en", "web"),
        (403, prose(8, 100) + " and more", "en", "web"),
        (404, f"{prose(404, 60)} {BENCHMARK_ITEM}", "en", "web"),
        (9, prose(9, 100), "de", "books"),
    ]
    write_reference_tables(
        spark,
        tmp_path,
        [(400, 0), *((n, 1) for n in range(300))],
        [(1, BENCHMARK_ITEM)],
    )
    raw_df = create_df(spark, clean_rows + bad_rows + make_edge_case_documents())
    docs = input_df = stored(
        add_conflicting_columns(
            raw_df, "kept", "size", "node", "copies", "contaminated"
        )
    )
    ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_df.dtypes
        docs = stored(stage(spark, docs, str(tmp_path)))
        ids_by_stage[name] = to_multiset(docs.select("doc_id"))

    retained_ids = [*range(300), 9001, 9001, None, 9004]
    assert ids_by_stage["quality_rules"] == to_multiset(
        zip([*retained_ids, 9001, 9, 402, 403, 404])
    )
    assert ids_by_stage["near_dedup"] == to_multiset(zip([*retained_ids, 404]))
    assert ids_by_stage["decontamination"] == to_multiset(zip(retained_ids))
    # "books" has 10,000 of the 90,210 words and is weighted enough to reach its 30,000-word cap.
    assert {ids_by_stage["source_mixing"][n,] for n in range(0, 300, 3)} == {3}
    assert {ids_by_stage["source_mixing"][n,] for n in range(2, 300, 3)} == {0, 1}
    assert ids_by_stage["token_files"] == ids_by_stage["source_mixing"]
    starts, lengths = zip(*sorted(docs.select("start", "n_tokens").collect()))
    assert starts == (0, *accumulate(lengths[:-1]))


def test_empty_tables_pass_through_all_stages(spark, tmp_path):
    write_reference_tables(spark, tmp_path, [], [])
    create_df(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert (
        result.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
        and result.isEmpty()
    )
