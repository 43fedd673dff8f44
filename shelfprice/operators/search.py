"""Text search: term postings, BM25 scoring, product answers and the name index.

Tokens: text lower-cased, á é í ó ú ü ñ folded to a e i o u u n, then maximal
runs of ``[a-z0-9]``. Queries come as a table ``(query_id, text)``, so one job
answers many, and queries with the same words are answered once. What is searched is dealt
out by product, over more tasks the more there is to find, and meets the broadcast query
terms there: matches are never shuffled by term, and no task holds all of a common one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.joins import bounded_broadcast
from ..functions.ranking import row_number_spread
from ..session import staged

K1 = 1.2
B = 0.75
# Accented letters folded before tokenizing, and what they fold to.
FOLD_FROM = "áéíóúüñ"
FOLD_TO = "aeiouun"


def tokens(text: Column) -> Column:
    """Lower-case, fold accents, split into maximal ``[a-z0-9]`` runs."""
    folded = F.translate(F.lower(F.coalesce(text, F.lit(""))), FOLD_FROM, FOLD_TO)
    return F.regexp_extract_all(folded, F.lit("([a-z0-9]+)"), 1)


def search_index_build(docs: DataFrame, key: list[str], fields: dict[str, str]) -> tuple[DataFrame, DataFrame]:
    """Postings ``(key, field, term, tf, doc_len)`` and per-field document statistics.

    ``fields`` maps an index field name to a column of ``docs``. Null fields give
    no tokens; every document still counts in N and in the average length.
    """
    per_field = None
    for fname, col in fields.items():
        part = docs.select(*key, F.lit(fname).alias("field"), tokens(F.col(col)).alias("_t"))
        per_field = part if per_field is None else per_field.unionByName(part)
    with_len = per_field.withColumn("doc_len", F.size("_t").cast("int"))
    postings = (with_len.select(*key, "field", "doc_len", F.explode("_t").alias("term"))
                .groupBy(*key, "field", "term", "doc_len").agg(F.count(F.lit(1)).cast("int").alias("tf"))
                .select(*key, "field", "term", "tf", "doc_len"))
    stats = (with_len.groupBy("field")
             .agg(F.count(F.lit(1)).alias("n_docs"), F.avg("doc_len").alias("avg_len")))
    return postings, stats


def query_terms(queries: DataFrame) -> DataFrame:
    """Distinct tokens of each query."""
    return (queries.select("query_id", F.explode(F.array_distinct(tokens(F.col("text")))).alias("term"))
            .distinct())


# Matches that one task finds, about.
MATCHES_PER_TASK = 1 << 20


def _tasks(df: DataFrame, matches: int | None) -> int:
    return max(df.sparkSession.sparkContext.defaultParallelism, (matches or 0) // MATCHES_PER_TASK + 1)


def _questions(queries: DataFrame) -> DataFrame:
    """Each query with its distinct tokens in order, as one text."""
    return staged(query_terms(queries).groupBy("query_id")
                  .agg(F.array_join(F.array_sort(F.collect_set("term")), " ").alias("question")))


# A query batch with at most this many distinct terms has them pushed into the
# postings scan as an IN filter (row groups of sorted postings are skipped).
MAX_PUSHED_TERMS = 10_000


def search_bm25(postings: DataFrame, stats: DataFrame, queries: DataFrame, key: list[str],
                field: str = "description") -> DataFrame:
    """BM25 score of each matching document for each query, rounded to 6 places."""
    p = postings.filter(F.col("field") == field)
    terms = [r["term"] for r in query_terms(queries).select("term").distinct()
             .limit(MAX_PUSHED_TERMS + 1).collect()]
    if len(terms) <= MAX_PUSHED_TERMS:
        p = p.filter(F.col("term").isin(terms))
    st = stats.filter(F.col("field") == field).select("n_docs", "avg_len").first()
    asked = _questions(queries)
    df = p.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    asked_terms = staged(asked.groupBy("question").agg(F.count(F.lit(1)).alias("n_queries"))
                         .withColumn("term", F.explode(F.split("question", " "))).join(df, "term"))
    tasks = _tasks(p, asked_terms.agg(F.sum(F.col("df") * F.col("n_queries"))).first()[0])
    # Postings of a document lie together, so its matches are summed where they are found.
    hits = (p.repartition(tasks, key[-1]).join(bounded_broadcast(asked_terms), "term")
            .withColumn("n_docs", F.lit(st["n_docs"] if st else 0))
            .withColumn("avg_len", F.lit(float(st["avg_len"] or 0.0) if st else 0.0)))
    n = F.col("n_docs").cast("double")
    idf = F.log(F.lit(1.0) + (n - F.col("df") + 0.5) / (F.col("df") + 0.5))
    tf = F.col("tf").cast("double")
    norm = tf + F.lit(K1) * (F.lit(1 - B) + F.lit(B) * F.col("doc_len") / F.col("avg_len"))
    part = idf * tf * F.lit(K1 + 1) / norm
    return (hits.groupBy("question", *key).agg(F.sum(part).alias("_s"))
            .join(bounded_broadcast(asked), "question")
            .select("query_id", *key, F.round("_s", 6).alias("score")))


def _clean_brand(b: Column) -> Column:
    trimmed = F.regexp_replace(F.coalesce(b, F.lit("")), r"^\s+|\s+$", "")
    return F.regexp_replace(trimmed, "['’‘]", "")


def brand_rollup(products: DataFrame) -> DataFrame:
    """Each product's brands across merchants, cleaned, in merchant order, and a label."""
    ordered = (products.groupBy("id_producto")
               .agg(F.array_sort(F.collect_list(F.struct("id_comercio", "productos_marca"))).alias("_b")))
    cleaned = F.transform("_b", lambda x: _clean_brand(x["productos_marca"]))
    kept = F.array_distinct(F.filter(cleaned, lambda m: (m != "") & (m != "sin marca") & (m != "VARIOS")))
    return ordered.select("id_producto", kept.alias("brands")).withColumn(
        "label", F.when(F.size("brands") == 0, F.lit("n/a")).otherwise(F.array_join("brands", "/")))


def product_search(products: DataFrame, scores: DataFrame) -> DataFrame:
    """One row per query and matching product, ranked by merchant count then score.

    Every match is ranked (no cap), so the rank is computed over a
    range-partitioned sort rather than one window per query: a query matching
    most of the catalog still spreads over many tasks.
    """
    per_product = (products.groupBy("id_producto")
                   .agg(F.count(F.lit(1)).alias("n_merchants"),
                        F.array_sort(F.collect_set("productos_descripcion")).alias("descriptions"),
                        F.array_sort(F.collect_set("productos_marca")).alias("brands")))
    labels = brand_rollup(products).select("id_producto", F.col("label").alias("brand_label"))
    best = staged(scores.filter(F.col("score") > 0).groupBy("query_id", "id_producto")
                  .agg(F.max("score").alias("score")))
    j = best.join(per_product, "id_producto").join(labels, "id_producto")
    ranked = row_number_spread(j, ["query_id"], [F.desc("n_merchants"), F.desc("score"), F.asc("id_producto")],
                               tasks=_tasks(best, best.count()))
    return ranked.withColumn("rank", F.col("rank").cast("int")).select(
        "query_id", "id_producto", F.round("score", 6).alias("score"), "n_merchants", "descriptions",
        "brands", "brand_label", "rank")


def name_index(obs: DataFrame) -> DataFrame:
    """Observation-name postings ``(id, term, tf)``."""
    return (obs.filter(F.col("name").isNotNull())
            .select("id", F.explode(tokens(F.col("name"))).alias("term"))
            .groupBy("id", "term").agg(F.count(F.lit(1)).cast("int").alias("tf")))


def search_index_update(index: DataFrame, upserts: DataFrame, deleted_ids: DataFrame) -> DataFrame:
    """Apply inserted or changed rows (re-indexed) and deleted ids to a name index.

    A changed row is a delete of its old postings plus an insert of new ones, so
    the result equals an index rebuilt from the changed table.
    """
    gone = upserts.select("id").unionByName(deleted_ids.select("id")).distinct()
    kept = index.join(gone, "id", "left_anti")
    return kept.unionByName(name_index(upserts))


def search_all_terms(obs: DataFrame, queries: DataFrame, limit: int = 100) -> DataFrame:
    """Up to ``limit`` smallest EANs whose name has every query word, shown by newest named rows."""
    named = obs.filter(F.col("name").isNotNull())
    # An EAN is observed again and again under few names; each name is searched once.
    names = staged(named.filter(F.col("ean") != "").select("ean", "name").distinct()
                   .select("ean", F.array_distinct(tokens(F.col("name"))).alias("words")))
    asked = _questions(queries)
    terms = (asked.select("question").distinct().withColumn("wanted", F.split("question", " "))
             .withColumn("term", F.explode("wanted")))
    counts = names.select(F.explode("words").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    # A name with every word has the rarest one, so only names with that are looked at.
    rarest = staged(terms.join(counts, "term", "left").groupBy("question", "wanted")
                    .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "term")).alias("_t"))
                    .select("question", "wanted", "_t.term", "_t.n"))
    tasks = _tasks(names, rarest.agg(F.sum("n")).first()[0])
    matched = (names.repartition(tasks, "ean").withColumn("term", F.explode("words"))
               .join(bounded_broadcast(rarest), "term").filter(F.size(F.array_except("wanted", "words")) == 0)
               .select("question", "ean").distinct())
    w = Window.partitionBy("question").orderBy("ean")
    top = staged(matched.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= limit).drop("_r"))
    last = staged(named.join(bounded_broadcast(top.select("ean").distinct()), "ean", "left_semi")
                  .groupBy("ean").agg(F.max("fetched_at").alias("fetched_at")))
    shown = named.join(bounded_broadcast(last), ["ean", "fetched_at"], "left_semi")
    return top.join(bounded_broadcast(asked), "question").join(shown, "ean").select("query_id", "ean", "id", "fetched_at", "name", "image_url",
                                         "precio_centavos")


# DuckDB statement of the all-words search over observations and search_queries, used to test it.
EANS_NAMED_WITH_EVERY_WORD_SQL = """
WITH tok AS (SELECT *, list_distinct(regexp_extract_all(translate(lower(coalesce(name, '')), 'áéíóúüñ', 'aeiouun'), '[a-z0-9]+')) AS t
             FROM observations WHERE name IS NOT NULL),
q AS (SELECT query_id, list_distinct(regexp_extract_all(translate(lower(text), 'áéíóúüñ', 'aeiouun'), '[a-z0-9]+')) AS qt
      FROM search_queries),
m AS (SELECT DISTINCT q.query_id, tok.ean FROM q JOIN tok ON len(q.qt) > 0 AND list_has_all(tok.t, q.qt)
      WHERE tok.ean <> ''),
top AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY ean) AS r FROM m) WHERE r <= 100),
newest AS (SELECT ean, max(fetched_at) AS fa FROM observations WHERE name IS NOT NULL GROUP BY ean)
SELECT top.query_id, o.ean, o.id, o.fetched_at, o.name, o.image_url, o.precio_centavos
FROM top JOIN newest USING (ean) JOIN observations o ON o.ean = top.ean AND o.fetched_at = newest.fa AND o.name IS NOT NULL
"""
