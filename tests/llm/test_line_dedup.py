"""Test line deduplication against brute-force pairwise comparison."""

from collections import Counter
from math import comb
from string import ascii_lowercase

from meterhouse.llm import line_dedup
from meterhouse.llm.line_dedup import deduplicate_lines, distinct_lines
from tests.llm.prose import RandomTextGenerator, find_similarity_roots


def shingles(line):
    return {line[start : start + 8] for start in range(max(len(line) - 7, 1))}


def make_near_duplicate_lines(rng, num_chars, similarity_pct):
    """Return a text of two lines whose Jaccard similarity just meets ``similarity_pct``."""
    line = "".join(rng.choices(ascii_lowercase, k=num_chars))
    return f"{line}\n{line[: num_chars - len(shingles(line)) * (100 - similarity_pct) // 100]}"


def test_keeps_first_occurrence_and_all_blank_lines(docs_of):
    docs = docs_of(
        {5: "home\n\nmenu\n\nmenu \r\nend", 2: "menu\n", 3: None, 4: "", 9: "menu"}
    )
    result = deduplicate_lines(docs).collect()
    assert {row.doc.doc_id: row.doc.text for row in result} == {
        2: "menu\n",
        3: None,
        4: "",
        5: "home\n\n\nend",
        9: "",
    }
    assert sorted((r.doc.doc_id, n) for r in result for n in r.removed) == [
        (5, 2),
        (5, 4),
        (9, 0),
    ]


def test_detects_near_duplicates_with_high_recall_and_no_false_positives(docs_of):
    rng = RandomTextGenerator(1)
    lines = []
    for _ in range(150):
        base = rng.text(rng.randint(15, 60))
        lines += [base, base, rng.edited(base, 1), rng.edited(base, 2), base + " ok"]
    lines += [long_line := rng.text(8000), rng.edited(long_line, 20)]
    rng.shuffle(lines)
    texts = ["\n".join(lines[start : start + 10]) for start in range(0, len(lines), 10)]
    roots = find_similarity_roots(
        {divmod(n, 10): shingles(line) for n, line in enumerate(lines)}
    )

    similar_to = {
        (r.doc_id, r.line_no): r.similar_to
        for r in distinct_lines(docs_of(texts)).collect()
    }
    assert similar_to.keys() == {divmod(lines.index(line), 10) for line in lines}
    matches = {
        line: tuple(canonical) for line, canonical in similar_to.items() if canonical
    }
    assert all(
        canonical < line and roots[line] == roots[canonical]
        for line, canonical in matches.items()
    )
    assert not matches.keys() & matches.values()
    assert len(matches) >= 0.99 * sum(line != roots[line] for line in similar_to)


def test_recall_just_above_the_threshold(docs_of):
    rng = RandomTextGenerator(2)
    bases = [rng.text(200)[: rng.randint(40, 400)].strip() for _ in range(500)]
    texts = [
        f"{base}\n{base}{rng.text(50)[: len(shingles(base)) // 4]}" for base in bases
    ]
    assert (
        distinct_lines(docs_of(texts)).where("similar_to IS NOT NULL").count()
        >= 0.96 * 500
    )


def test_recall_on_short_lines(docs_of):
    rng = RandomTextGenerator(4)
    cases = [(num_chars, 80) for num_chars in (12, 17, 22, 27, 32, 40)] + [
        (17, 90),
        (27, 90),
    ]
    texts = [
        make_near_duplicate_lines(rng, *case) for case in cases for _ in range(1000)
    ]
    matches = distinct_lines(docs_of(texts)).where("similar_to IS NOT NULL").collect()
    match_counts = Counter(cases[row.doc_id // 1000] for row in matches)
    assert all(
        match_counts[case] >= {80: 960, 90: 995}[case[1]] for case in cases
    ), match_counts


def test_detects_all_near_duplicates_sharing_an_lsh_band(docs_of):
    rng = RandomTextGenerator(5)
    docs = docs_of([make_near_duplicate_lines(rng, 12, 80) for _ in range(5000)])
    bucketed_df = line_dedup._add_lsh_buckets(
        line_dedup._drop_exact_duplicates(docs), line_dedup.LineSimilarity()
    )
    buckets = {
        (row.doc_id, row.line_no): set(row.buckets) for row in bucketed_df.collect()
    }
    actual = {
        row.doc_id
        for row in distinct_lines(docs).where("similar_to IS NOT NULL").collect()
    }
    assert actual == {n for n in range(5000) if buckets[n, 0] & buckets[n, 1]}


def test_prunes_most_long_pairs_below_threshold_before_verification(
    docs_of, monkeypatch
):
    rng = RandomTextGenerator(3)
    base = rng.text(600)[:1500]
    variants = [base + rng.text(100)[:260] for _ in range(60)]
    original_verify = line_dedup._verified
    pair_counts = []

    def verify_spy(lines, similarity, pairs):
        pair_counts.append(pairs.count())
        return original_verify(lines, similarity, pairs)

    monkeypatch.setattr(line_dedup, "_verified", verify_spy)
    assert (
        distinct_lines(docs_of(variants)).where("similar_to IS NOT NULL").count() == 0
    )
    # 520 differing shingles flip 408 bits on average; the bitmap filter allows 389, so 7% pass.
    assert pair_counts and sum(pair_counts) < 0.1 * comb(len(variants), 2)


def test_skips_bitmaps_for_isolated_candidate_pairs(docs_of, monkeypatch):
    rng = RandomTextGenerator(6)
    lines = ["".join(rng.choices(ascii_lowercase, k=400)) for _ in range(21)]
    texts = [f"{line}\n{line}a" for line in lines]
    texts[0] += f"\n{lines[0]}b"
    original_bitmaps = line_dedup._bitmaps
    bitmap_nodes = []

    def bitmaps_spy(lines, similarity):
        bitmap_nodes.extend(tuple(row.node) for row in lines.collect())
        return original_bitmaps(lines, similarity)

    monkeypatch.setattr(line_dedup, "_bitmaps", bitmaps_spy)
    canonical_rows = (
        distinct_lines(docs_of(texts)).where("similar_to IS NULL").collect()
    )
    assert sorted(row[:2] for row in canonical_rows) == [(n, 0) for n in range(21)]
    assert sorted(bitmap_nodes) == [(0, 0), (0, 1), (0, 2)]


def test_salted_buckets_keep_all_lines_and_are_not_flagged_as_pairs(spark):
    buckets = "array(xxhash64(0), xxhash64(1, id div 2), xxhash64(2, id div 3), xxhash64(3, id))"
    bucketed_df = spark.range(3000).selectExpr(
        "id AS doc_id", "0 AS line_no", f"{buckets} AS buckets"
    )
    sizes_df = (
        line_dedup._drop_singleton_buckets(bucketed_df)
        .groupBy("bucket", "band", "is_pair")
        .count()
    )
    actual = Counter(row[1:] for row in sizes_df.collect())
    assert actual == {(0, False, 3000): 1, (1, True, 2): 1500, (2, False, 3): 1000}


def test_preserves_session_config(spark, docs_of, setting):
    setting("spark.sql.codegen.hugeMethodLimit", 9000)
    distinct_lines(docs_of(["one line"]))
    assert spark.conf.get("spark.sql.codegen.hugeMethodLimit") == "9000"
    assert spark.conf.get("parquet.enable.dictionary", None) is None


def test_splits_text_once_despite_downstream_filters(docs_of):
    docs = docs_of(["\n".join(["menu"] * 50_000 + ["end"]), None])
    result = deduplicate_lines(docs).where("size(removed) = 0 OR doc.text LIKE '%end'")
    assert result._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1
    assert {row.doc.text for row in result.collect()} == {"menu\nend", None}
