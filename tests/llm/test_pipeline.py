"""Test the corpus pipeline on synthetic documents that exercise each stage."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.compare import collect_row_counts
from tests.llm.corpus import (
    COLUMNS,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.parallel import cases_in_parallel
from topicweave.storage.versions import current_version

STAGES = dict(corpus_pipeline.STAGES)


def test_each_stage_removes_only_expected_documents(spark, tmp_path, work_dir):
    rng = random.Random(0)
    benchmark_text = generate_text(rng, 40)
    clean_texts = [generate_text(rng, 200) for _ in range(60)]
    # Add low-quality text, then an exact duplicate, a near-duplicate and an edited benchmark item.
    texts = clean_texts + [
        generate_text(rng, 90).upper().replace(" ", "!!! ") for _ in range(20)
    ]
    texts += [
        clean_texts[0],
        apply_random_edits(rng, clean_texts[1], 2),
        f"{generate_text(rng, 150)} {apply_random_edits(rng, benchmark_text, 4)}",
    ]
    data_dir = write_corpus(
        tmp_path,
        documents=[
            (n, text, "xx", f"s{n % 3}", len(text)) for n, text in enumerate(texts)
        ],
        labels=[(n, int(n < 60), 0) for n in range(0, 80, 2)],
        benchmark=[(0, benchmark_text)],
    )
    mixed_df = corpus_pipeline.run(spark, data_dir, work_dir=work_dir)

    remaining_ids = set(range(len(texts)))
    for name, removed_ids in zip(STAGES, [range(60, 80), [0], [81], [82]]):
        remaining_ids -= set(removed_ids)
        stage_df = spark.read.parquet(current_version(spark, f"{work_dir}/{name}"))
        assert stage_df.columns == list(COLUMNS["documents"])
        assert sorted(row.doc_id for row in stage_df.collect()) == sorted(remaining_ids)

    doc_counts = Counter(row.doc_id for row in mixed_df.collect())
    assert set(doc_counts) <= remaining_ids and max(doc_counts.values()) == 2
    assert collect_row_counts(mixed_df.select("source")) == {
        ("s0",): 38,
        ("s1",): 35,
        ("s2",): 17,
    }
    resumed_df = corpus_pipeline.run(spark, data_dir, work_dir=work_dir)
    assert resumed_df.inputFiles() == mixed_df.inputFiles()


@pytest.fixture(scope="module")
def stage_runs(request, spark, odd_corpus_dir, empty_corpus_dir):
    def check_stage(session, name, is_empty):
        data_dir = empty_corpus_dir if is_empty else odd_corpus_dir
        docs_df = session.read.parquet(f"{data_dir}/documents.parquet")
        null_id_df = docs_df.filter("doc_id % 4 = 0").selectExpr(
            "NULL", "* EXCEPT (doc_id)"
        )
        docs_df = with_conflicting_columns(
            docs_df.union(docs_df.filter("doc_id % 3 = 0")).union(null_id_df)
        )
        result_df = STAGES[name](session, docs_df, data_dir)
        assert sorted(result_df.columns) == sorted(docs_df.columns)
        input_counts, output_counts = (
            collect_row_counts(df.drop("epoch", "position"))
            for df in (docs_df, result_df)
        )
        assert (
            set(output_counts) <= set(input_counts) and bool(output_counts) != is_empty
        )
        assert output_counts <= (
            input_counts + input_counts if name == "source_mixing" else input_counts
        )

    with cases_in_parallel(
        request, spark, test_stage_passes_odd_rows_on_unchanged, check_stage
    ) as futures:
        yield futures


@pytest.mark.parametrize("is_empty", [False, True])
@pytest.mark.parametrize("name", STAGES)
def test_stage_passes_odd_rows_on_unchanged(request, stage_runs, name, is_empty):
    stage_runs[request.node.nodeid].result()
