"""Test the built-in corpus queries and the pipeline on sample and edge-case tables."""

import hashlib
import zlib

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from meterhouse.llm import cross_checks, queries
from meterhouse.llm.corpus import TABLE_SCHEMAS, deduplicate_by_id, read_table
from meterhouse.llm.frames import materialize
from meterhouse.llm.language_model import SMOOTHING_STRENGTHS
from meterhouse.llm.packing import resolve_tokenizer_path
from meterhouse.runtime.session import create_local_dataframe
from tests.comparison import assert_same_rows
from tests.llm.prose import EDGE_CASE_TEXTS, RandomTextGenerator, load_sample_texts
from tests.llm.test_language_model import assert_scores, compute_reference_scores
from tests.llm.test_suffix_dedup import deduplicate_by_brute_force

CROSS_CHECK_SQL = {
    queries.nearest_vectors: cross_checks.NEAREST_VECTORS,
    queries.benchmark_contamination: cross_checks.BENCHMARK_CONTAMINATION,
    queries.near_duplicate_components: cross_checks.NEAR_DUPLICATE_COMPONENTS,
}
JOBS = [
    *CROSS_CHECK_SQL,
    queries.page_languages,
    queries.repeated_substrings,
    queries.language_model_scores,
    queries.toxicity_scores,
    queries.pseudonymized_documents,
    queries.deduplicated_lines,
    queries.packed_sequences,
    corpus_pipeline.run,
]
CONFLICTING_COLUMNS = "score node root size words start length removed doc row lines count n toxic".split()


def write_corpus(spark, folder, **rows_by_table):
    """Write corpus tables with extra columns whose names collide with the operators' columns."""
    for name, schema in TABLE_SCHEMAS.items():
        df = create_local_dataframe(spark, rows_by_table.get(name, []), schema)
        extra_columns = {
            column: F.lit("x")
            for column in CONFLICTING_COLUMNS
            if column not in df.columns
        }
        df.withColumns(extra_columns).coalesce(2).write.parquet(
            f"{folder}/{name}.parquet"
        )
    return str(folder)


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory):
    return write_corpus(spark, tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def odd_corpus(spark, tmp_path_factory):
    rows = [
        (50 * n, text)
        for n, text in enumerate(
            [*EDGE_CASE_TEXTS, RandomTextGenerator(1).text(40_000)]
        )
    ]
    rows += [*rows[:5], (150, "another text"), (None, "no id")]
    return write_corpus(
        spark,
        tmp_path_factory.mktemp("odd"),
        documents=[(n, text, "en" if n else None, None, None) for n, text in rows],
        labels=[(0, None, None), (None, 1, 1), (50, 1, 0), (50, 1, 0), (999, 0, 1)],
        benchmark=[(None, "one"), (1, None), (2, ""), (3, "absent"), (3, "absent")],
        pages=[(n, text and text[:40], text) for n, text in rows],
        embeddings=[(n, [0.5, -0.5]) for n, _ in rows] + [(50, None), (7, None)],
    )


@pytest.mark.parametrize("query", CROSS_CHECK_SQL)
def test_query_matches_reference_sql(spark, sample, query):
    folder = sample("sf0.01").folder
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
    assert_same_rows(query(spark, folder), connection, CROSS_CHECK_SQL[query])


@pytest.mark.parametrize("job", JOBS)
def test_empty_tables_produce_no_rows(spark, empty_corpus, job):
    assert job(spark, empty_corpus).collect() == []


@pytest.mark.parametrize("job", JOBS)
def test_edge_case_rows_produce_one_result_per_id(spark, odd_corpus, job):
    rows = [row.asDict() for row in job(spark, odd_corpus).collect()]
    first_rows = [
        row for row in rows if row.get("piece", 0) == 0 and row.get("rank", 1) == 1
    ]
    # The text 'One' is a near duplicate of 'one', so the pipeline drops it.
    expected = [
        n for n in range(0, 500, 50) if n != 200 or job is not corpus_pipeline.run
    ]
    assert sorted(next(iter(row.values())) for row in first_rows) == expected


def test_deduplicate_by_id_keeps_row_with_max_text(spark):
    rows = [
        (1, "a", 1),
        (1, "b", 2),
        (1, "b", 3),
        (1, None, 4),
        (None, "c", 5),
        (2, None, 6),
    ]
    df = create_local_dataframe(spark, rows, "doc_id long, text string, row int")
    assert sorted(deduplicate_by_id(df).collect()) == [(1, "b", 3), (2, None, 6)]


def test_repeated_substrings_match_brute_force_on_sample(spark, sample):
    folder = sample("sf0.001").folder
    texts = load_sample_texts(folder)
    sizes = {doc_id: len(text.encode()) for doc_id, text in texts.items()}
    assert sorted(queries.repeated_substrings(spark, folder).collect()) == [
        (
            n,
            sizes[n],
            sizes[n] - len(kept_bytes),
            span_count,
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for n, (kept_bytes, span_count) in deduplicate_by_brute_force(
            texts, 400, keep_first=False
        ).items()
    ]


def test_deduplicated_substrings_returns_removed_spans_and_remaining_text(
    spark, tmp_path
):
    generator = RandomTextGenerator(1)
    passage = "é" + " ".join(f"w{n:03}" for n in range(80))[:398]
    short_passage = " ".join(f"s{n:03}" for n in range(80))
    assert (len(passage.encode()), len(short_passage.encode())) == (400, 399)
    texts = [
        f"ñ<{passage}>",
        f"[{passage}]",
        f"<{short_passage}>",
        f"[{short_passage}]",
        generator.text(500),
        None,
    ]
    documents = [(n, text, "en", "web", None) for n, text in enumerate(texts)]
    folder = write_corpus(spark, tmp_path, documents=documents)

    rows = sorted(queries.deduplicated_substrings(spark, folder).collect())
    assert [(row.n_removed, row.spans, row.text) for row in rows] == [
        (400, [(3, 403)], "ñ<>"),
        (400, [(1, 401)], "[]"),
        *((0, [], text or "") for text in texts[2:]),
    ]
    assert all(
        row.kept_sha256 == hashlib.sha256(row.text.encode()).hexdigest() for row in rows
    )


def test_language_model_outperforms_unigrams_on_held_out_documents(spark, sample):
    folder = sample("sf0.01").folder
    result = materialize(queries.language_model_scores(spark, folder))
    texts = load_sample_texts(folder)
    expected = compute_reference_scores(
        texts, lambda doc_id: zlib.crc32(b"%d" % doc_id) % 7 == 2, SMOOTHING_STRENGTHS
    )
    assert_scores(result, expected)
    assert result.where("held_out").selectExpr("sum(score - base_score)").first()[0] > 0


def test_toxicity_recall_and_false_positive_rate_on_held_out_documents(spark, sample):
    folder = sample("sf0.1").folder
    scores = queries.toxicity_scores(spark, folder).where("held_out")
    labelled = scores.join(read_table(spark, folder, "labels"), "doc_id")
    positive_rates = dict(labelled.groupBy("toxic").avg("predicted").collect())
    assert positive_rates[1] >= 0.9 and positive_rates[0] <= 0.005
    # Some low-quality texts are labelled toxic even though they no longer contain a toxic term.
    assert (
        labelled.where("toxic = 1 AND quality = 1").agg(F.avg("predicted")).first()[0]
        >= 0.97
    )


def test_packed_sequences_match_tokenizer_on_sample(spark, sample):
    folder = sample("sf0.01").folder
    encode = Tokenizer.from_file(resolve_tokenizer_path(queries.TOKENIZER)).encode
    texts = load_sample_texts(folder)
    token_ids = {
        n: [*encode(text, add_special_tokens=False).ids, 0] for n, text in texts.items()
    }
    rows = queries.packed_sequences(spark, folder).collect()
    assert sorted((row.doc_id, row.start, row.ids_crc32) for row in rows) == [
        (n, start, zlib.crc32(np.array(token_ids[n][start : start + 2048], "<u4")))
        for n in sorted(token_ids)
        for start in range(0, len(token_ids[n]), 2048)
    ]
    assert (
        len({row.sequence_id for row in rows})
        <= sum(map(len, token_ids.values())) / 2048 + 2
    )


def test_each_pipeline_stage_drops_expected_documents(spark, tmp_path):
    generator = RandomTextGenerator(1)
    body = generator.words(200)
    benchmark_text = generator.text(12)
    footer = generator.text(10)
    texts = {
        1: f"{' '.join(body)}\n{footer}",
        # Synthetic toxic example.
        2: f"{generator.text(30)} you idiot",
        3: f"{(unique_text := generator.text(30))}\n{footer}",
        4: f"{footer}\n\n{footer}",
        5: "\n".join(" ".join(body[start : start + 20]) for start in range(0, 200, 20)),
        6: f"{generator.text(30)} {benchmark_text}",
        7: None,
    }
    documents = [
        (n, text, "en", "web", text and len(text)) for n, text in texts.items()
    ]
    folder = write_corpus(
        spark, tmp_path, documents=documents, benchmark=[(1, benchmark_text)]
    )

    docs = input_docs = read_table(spark, folder, "documents")
    for (_, stage), dropped_id in zip(
        corpus_pipeline.STAGES, (2, 4, 5, 6), strict=False
    ):
        docs = materialize(stage(spark, docs, folder))
        del texts[dropped_id]
        assert docs.dtypes == input_docs.dtypes
        assert sorted(row.doc_id for row in docs.collect()) == list(texts)
    assert docs.where("doc_id = 3").first()[:6] == (
        3,
        unique_text,
        "en",
        "web",
        len(unique_text),
        "x",
    )
    packed = corpus_pipeline.pack(spark, docs, folder)
    assert sorted(row.doc_id for row in packed.collect()) == [1, 3, 7]
