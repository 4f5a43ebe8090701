"""End-to-end tests from raw documents to sequences. The toxic word and email are synthetic."""

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from flightmarts.llm.tasks import materialize
from flightmarts.operators.conform import create_small_df
from tests.llm.corpora import (
    documents,
    replace_random_words,
    build_edge_case_documents,
    generate_text,
    get_tokenizer_path,
)
from tests.support import collect_sorted_tuples

BENCHMARK_ITEM = generate_text(500, 20)


def write_tables(spark, data_dir, rows):
    labels = [(doc_id, int(doc_id < 15)) for doc_id in range(60)]
    tables = {
        "documents": documents(spark, rows).withColumn(
            "n_chars", F.length("text").cast("bigint")
        ),
        "labels": create_small_df(spark, labels, "doc_id bigint, toxic int"),
        "benchmark": create_small_df(
            spark, [(1, BENCHMARK_ITEM)], "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return tables["documents"]


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rows = [
        (seed, generate_text(seed, 60, 300) + " snarfx" * (seed < 15))
        for seed in range(60)
    ]
    rows += [
        (100, generate_text(100, 200) + " snarfx"),
        (101, generate_text(100, 200)),
        (102, replace_random_words(generate_text(100, 200), 0, 1)),
        (103, f"{generate_text(103, 50)} {BENCHMARK_ITEM}"),
        (104, "write to someone@example.org"),
        *build_edge_case_documents(),
    ]
    stage_dfs = [write_tables(spark, tmp_path, rows)]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], str(tmp_path))))

    doc_ids = [
        {doc_id for (doc_id,) in collect_sorted_tuples(df, "doc_id")}
        for df in stage_dfs
    ]
    dropped_ids = [before - after for before, after in zip(doc_ids, doc_ids[1:])]
    assert dropped_ids == [
        {*range(15), 100},
        {102, 9006, 2**63 - 1},
        {103},
        set(),
        set(),
    ]
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    assert collect_sorted_tuples(
        stage_dfs[4].where("doc_id = 104"), "text", "n_chars"
    ) == [("write to [EMAIL]", 16)]
    tokenizer = Tokenizer.from_file(get_tokenizer_path("word_bpe_49k"))
    masked_token_ids = [
        *tokenizer.encode("write to [EMAIL]", add_special_tokens=False).ids,
        2,
    ]
    assert collect_sorted_tuples(stage_dfs[5].where("doc_id = 104"), "ids") == [
        (np.uint32(masked_token_ids).tobytes(),)
    ]


def test_empty_corpus_produces_no_pieces(spark, tmp_path):
    write_tables(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
