"""Queries that run each operator on a corpus directory, called as `query(spark, corpus_dir)`.

Where a result or some of its columns can be expressed in SQL, a DuckDB reference query follows the
function. The tests check that the two agree.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from magnetide.llm.jaccard import JaccardJoin
from magnetide.llm.language import LanguageIdModel
from magnetide.llm.licenses import scan_licenses
from magnetide.llm.mixing import SourceMix, mix_sources, word_count
from magnetide.llm.packing import pack_pieces
from magnetide.llm.quality import COUNT_COLUMNS, LINE_RULES, apply_quality_rules
from magnetide.llm.sharding import assign_shards
from magnetide.llm.tokens import tokenize_pieces
from magnetide.llm.toxicity import ToxicityModel
from magnetide.llm.vector_search import VectorIndex, quantize_vector

SEQUENCE_TOKENS = 4096
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1


def read_table(spark: SparkSession, corpus_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{corpus_dir}/{table_name}.parquet")


def held_out() -> Column:
    """Return a predicate for the third of documents that is excluded from classifier training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def predict_standard_languages(docs: DataFrame) -> DataFrame:
    """Fit a language ID model on the training split and predict every document's language."""
    return LanguageIdModel.fit(docs.filter(~held_out())).identify(docs)


def build_standard_mix(docs: DataFrame, size: Column) -> SourceMix:
    """Mix sources with round-robin weights 5, 2, 1, up to 150% of the corpus and two epochs."""
    return mix_sources(docs, size, weights=(5, 2, 1), budget_share=1.5, max_epochs=2)


def build_standard_packing(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize and pack documents, returning each piece's position and token ID checksum."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces_df = tokenize_pieces(
        docs, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID, by_word=True
    )
    return pack_pieces(
        pieces_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Fit a toxicity model on the training split's labels and score every document."""
    docs, labels = (
        read_table(spark, corpus_dir, name) for name in ("documents", "labels")
    )
    scored_df = ToxicityModel.fit(docs, labels.filter(~held_out())).score(
        docs, threshold=0.7
    )
    return scored_df.select(
        "doc_id", held_out().alias("held_out"), "score", "predicted"
    )


def license_labels(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's license phrase matches and its labels from phrases and notices."""
    return scan_licenses(read_table(spark, corpus_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.start").cast("long").alias("first_word"),
        F.array_max("phrases.start").cast("long").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct("phrases.label")), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


LICENSE_PHRASES_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), places AS (
    SELECT doc_id, len(words) AS n_words, list_filter(
        list_transform(words, lambda word, i: {'start': i - 1, 'label': CASE
            WHEN words[i:i + 1] = ['cc', 'by'] THEN 'cc-by'
            WHEN words[i:i + 2] = ['general', 'public', 'license'] THEN 'gpl'
            WHEN words[i:i + 2] = ['all', 'rights', 'reserved'] THEN 'reserved' END}),
        lambda place: place.label IS NOT NULL) AS found
    FROM split
)
SELECT doc_id, n_words, len(found) AS n_base,
    found[1].start AS first_word, found[-1].start AS last_word,
    coalesce(array_to_string(list_sort(list_distinct([p.label FOR p IN found])), ','), '')
        AS base_labels
FROM places
"""


def nearest_vectors(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the 10 nearest neighbors of every embedding whose vec_id is divisible by 100."""
    vectors_df = read_table(spark, corpus_dir, "embeddings").select(
        "vec_id", quantize_vector(F.col("embedding"), 1024).alias("vector")
    )
    return VectorIndex.build(vectors_df).search(
        vectors_df.filter(F.col("vec_id") % 100 == 0), k=10
    )


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT DISTINCT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS v FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.v, c.v)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 100 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score
FROM scored QUALIFY rank <= 10
"""


def source_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the number of words that each document contributes to the standard mix."""
    docs = read_table(spark, corpus_dir, "documents")
    sized_df = docs.select("doc_id", "source", word_count("text").alias("size"))
    summary_df = build_standard_mix(sized_df, F.col("size")).summary()
    return summary_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def quality_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's quality metrics, removed line counts per rule and `kept` flag."""
    assessed_df = apply_quality_rules(read_table(spark, corpus_dir, "documents"))
    removed_line_cols = [f"n_{rule}_lines" for rule in LINE_RULES]
    return assessed_df.select(
        "doc_id",
        *COUNT_COLUMNS,
        "base_failed",
        "kept",
        *removed_line_cols,
        "lost_share",
    )


QUALITY_COUNTS_SQL = r"""
WITH split AS (
    SELECT doc_id, whole, regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
        [l FOR l IN string_split(whole, chr(10)) IF regexp_matches(l, '[^\x20\x09-\x0D]')] AS lines
    FROM (SELECT doc_id, coalesce(text, '') AS whole FROM documents)
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 1)) AS i,
        unnest([words[i:i + 2] FOR i IN range(1, len(words) - 1)]) AS three
    FROM split
), repeats AS (
    SELECT doc_id, count(DISTINCT i + shift) AS n
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1), range(3) s(shift)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
    coalesce(list_sum([length(w) FOR w IN words]), 0)::BIGINT AS word_chars,
    len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN repeats USING (doc_id)
"""


def language_predictions(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's predicted language and whether it was rejected for low confidence."""
    predictions_df = predict_standard_languages(
        read_table(spark, corpus_dir, "documents")
    )
    return predictions_df.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected"
    )


def packed_pieces(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Pack all documents into sequences of 4,096 tokens."""
    return build_standard_packing(read_table(spark, corpus_dir, "documents"))


def shard_slots(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Assign each document a slot in one of 16 shuffled shards with equal row counts."""
    docs = read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    return assign_shards(docs, shards=16).select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def jaccard_components(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Find connected components of documents with Jaccard similarity >= 0.9 on 3-word shingles."""
    docs = read_table(spark, corpus_dir, "documents")
    return JaccardJoin(shingle_words=3, min_percent=90).components(docs)


JACCARD_COMPONENTS_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), sets AS (
    SELECT doc_id, list_distinct([array_to_string(words[i:i + 2], ' ')
        FOR i IN range(1, greatest(len(words) - 2, least(len(words), 1)) + 1)]) AS members
    FROM split
), shingles AS (
    SELECT doc_id, len(members) AS n, unnest(members) AS shingle FROM sets
), links AS (
    SELECT a.doc_id, b.doc_id AS other FROM shingles a JOIN shingles b USING (shingle)
    WHERE a.doc_id <> b.doc_id GROUP BY a.doc_id, b.doc_id, a.n, b.n
    HAVING 100 * count(*) >= 90 * (a.n + b.n - count(*))
), reach(doc_id, origin) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT other, origin FROM reach JOIN links USING (doc_id)
)
SELECT doc_id, len(members) AS n_shingles,
    (SELECT min(origin) FROM reach r WHERE r.doc_id = sets.doc_id) AS component_id,
    (SELECT count(*) FROM links l WHERE l.doc_id = sets.doc_id) AS n_links
FROM sets
"""
