"""Feed ingestion: from raw feed lines to typed, gated price, store and banner rows.

Input is the staged line table ``lines(dump, dataset, file, line_no, text)``
(one row per line of every feed file) and, where merchant rules matter, the
rule table ``rules(cuit, rule, seq, find, replacement, reason, only_if_absent)``.
Every operator returns a DataFrame for all datasets of all dumps at once; no
operator loops over files or datasets on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schemas as S
from ..functions import fields as FX
from ..functions.joins import bounded_broadcast
from ..session import staged

DATASET = ["dump", "dataset"]


# ---------------------------------------------------------------- discovery

def dataset_discover(lines: DataFrame) -> DataFrame:
    """One row per dataset (a directory with price lines) and its name-derived facts.

    ``id_comercio`` is the number after ``comercio-sepa-``; ``dataset_date`` is the
    first valid date in the directory name and ``snapshot_date`` the date in the
    dump name.
    """
    ds = lines.filter(F.col("file") == S.PRODUCT_FILE).select(*DATASET).distinct()
    return ds.select(
        "dump", "dataset",
        FX.merchant_id_in("dataset").alias("id_comercio"),
        FX.first_date_in("dataset").alias("dataset_date"),
        FX.first_date_in("dump").alias("snapshot_date"),
    )


def dataset_facts(lines: DataFrame) -> DataFrame:
    """Per directory: name-derived facts, price lines present, CUIT, file names.

    The CUIT is field 3 of the first data line of the merchant file, split on
    ``|`` or ``;``. File names are made distinct without reading any text, and only
    merchant lines are read in full, so price lines cost next to nothing here.
    """
    files = lines.select(*DATASET, "file").distinct()
    banner_data = data_lines(lines, S.BANNER_FILE).select(*DATASET, "file", "line_no", "text")
    per_dir = files.unionByName(banner_data, allowMissingColumns=True).groupBy(*DATASET).agg(
        F.max((F.col("file") == S.PRODUCT_FILE).cast("int")).alias("_p"),
        F.min_by("text", "line_no").alias("_t"),
        F.array_sort(F.collect_set("file")).alias("files"))
    cuit = F.trim(FX.field(F.split("_t", "[|;]", -1), 3))
    return per_dir.select(
        "dump", "dataset",
        FX.merchant_id_in("dataset").alias("id_comercio"),
        FX.first_date_in("dataset").alias("dataset_date"),
        FX.first_date_in("dump").alias("snapshot_date"),
        (F.col("_p") == 1).alias("has_prices"),
        F.when(cuit != "", cuit).alias("cuit"),
        "files")


def dataset_completeness(files: DataFrame) -> DataFrame:
    """Which directories hold all three required files; a dump needs one complete one."""
    required = F.array(*[F.lit(f) for f in S.REQUIRED_FILES])
    per_dir = (
        files.filter(F.col("file").isin(S.REQUIRED_FILES))
        .groupBy("dump", "dataset")
        .agg(F.collect_set("file").alias("present"))
        .select("dump", "dataset",
                F.array_sort(F.array_except(required, F.col("present"))).alias("missing"))
        .withColumn("complete", F.size("missing") == 0)
    )
    valid = per_dir.groupBy("dump").agg(F.max(F.col("complete").cast("int")).alias("_v"))
    return (per_dir.join(valid, "dump")
            .withColumn("dump_valid", F.col("_v") == 1).drop("_v"))


def strip_footer(lines: DataFrame) -> DataFrame:
    """Drop near-blank lines and the 'last updated' trailer, anywhere in a file."""
    return lines.filter(~FX.is_blank_or_footer(F.col("text")))


def data_lines(lines: DataFrame, file: str | None = None) -> DataFrame:
    """Lines after the header (line 1), without blank and footer lines."""
    # The file is compared first: the footer patterns then run on its lines only.
    out = lines.filter(F.col("file") == file) if file else lines
    return strip_footer(out.filter(F.col("line_no") > 1))


# -------------------------------------------------------- merchant rules

def dataset_cuit(lines: DataFrame) -> DataFrame:
    """The CUIT of each dataset: field 3 of the first data line of its merchant file.

    The line is split on ``|`` or ``;`` since one merchant writes semicolons.
    """
    first = (
        data_lines(lines, S.BANNER_FILE)
        .groupBy(*DATASET)
        .agg(F.min_by("text", "line_no").alias("_t"))
    )
    cuit = F.trim(FX.field(F.split("_t", "[|;]", -1), 3))
    return first.select(*DATASET, F.when(cuit != "", cuit).alias("cuit"))


def provider_exclude(datasets: DataFrame, cuits: DataFrame, rules: DataFrame) -> DataFrame:
    """Split datasets into kept and skipped by the merchant blocklist.

    ``datasets`` has (dump, dataset); ``cuits`` comes from :func:`dataset_cuit`.
    A dataset whose CUIT is blocked is skipped with the smallest reason of its
    block rules; one without a readable CUIT is kept.
    """
    blocked = bounded_broadcast(
        rules.filter(F.col("rule") == "block")
        .groupBy("cuit").agg(F.min("reason").alias("reason"))
        .withColumn("_blocked", F.lit(True))
    )
    return (
        datasets.join(cuits, DATASET, "left")
        .join(blocked, "cuit", "left")
        .select(*DATASET, "cuit",
                F.coalesce(F.col("_blocked"), F.lit(False)).alias("skipped"),
                "reason")
    )


def _repair_rules(rules: DataFrame) -> DataFrame:
    return bounded_broadcast(
        rules.filter(F.col("rule") == "repair")
        .groupBy("cuit")
        .agg(F.array_sort(F.collect_list(F.struct("seq", "find", "replacement"))).alias("_repairs"))
    )


def feed_repair(lines: DataFrame, cuits: DataFrame, rules: DataFrame) -> DataFrame:
    """Apply each merchant's literal repairs, in rule order, to its price lines.

    Returns every input line with ``repaired`` telling whether its text changed;
    only ``productos.csv`` lines of datasets with repair rules can change.
    """
    repairs = _repair_rules(rules)
    keyed = lines.join(bounded_broadcast(cuits), DATASET, "left").join(repairs, "cuit", "left")
    fixed = F.when(
        (F.col("file") == S.PRODUCT_FILE) & F.col("_repairs").isNotNull(),
        F.aggregate(
            "_repairs", F.col("text"),
            lambda acc, r: F.when(r["find"].isNull() | (r["find"] == ""), acc)
            .otherwise(F.replace(acc, r["find"], F.coalesce(r["replacement"], F.lit("")))),
        ),
    ).otherwise(F.col("text"))
    return (keyed.withColumn("_orig", F.col("text"))
            .withColumn("text", fixed)
            .withColumn("repaired", F.col("text") != F.col("_orig"))
            .drop("_orig", "_repairs", "cuit"))


def feed_dedup_first(lines: DataFrame, cuits: DataFrame, rules: DataFrame) -> DataFrame:
    """For listed merchants keep the first price line per raw first-four-field key.

    Lines of datasets whose CUIT has a ``dedup`` rule are grouped by dataset and
    the first four ``|``-separated fields as raw text; the smallest ``line_no``
    stays. The grouping is a hash aggregate with map-side partial aggregation,
    and datasets of other merchants bypass it.
    """
    dedup = bounded_broadcast(
        rules.filter(F.col("rule") == "dedup").select("cuit").distinct()
        .withColumn("_dedup", F.lit(True))
    )
    flagged = (lines.join(bounded_broadcast(cuits), DATASET, "left").join(dedup, "cuit", "left")
               .withColumn("_dedup", F.coalesce("_dedup", F.lit(False))))
    cols = lines.columns
    keep_all = flagged.filter(~F.col("_dedup") | (F.col("file") != S.PRODUCT_FILE)).select(*cols)
    to_dedup = flagged.filter(F.col("_dedup") & (F.col("file") == S.PRODUCT_FILE))
    key = F.substring_index(F.col("text"), "|", 4)
    others = [c for c in cols if c not in ("dump", "dataset", "file", "line_no")]
    firsts = (
        to_dedup.withColumn("_key", key)
        .groupBy("dump", "dataset", "file", "_key")
        .agg(F.min(F.struct("line_no", *others)).alias("_first"))
        .select("dump", "dataset", "file", "_first.*")
        .select(*cols)
    )
    return keep_all.unionByName(firsts)


# ------------------------------------------------------------------ typing

def _typed(raw, kind: str):
    if kind == "int":
        return FX.as_int(raw, "int")
    if kind == "bigint":
        return FX.as_int(raw, "bigint")
    if kind == "decimal":
        return FX.as_decimal(raw, 10, 2)
    if kind == "coord":
        return FX.as_decimal(raw, 10, 6)
    return FX.null_if_empty(raw)


def _scan(lines: DataFrame, file: str, layout, widths: list[int],
          typed_kinds=("int", "bigint", "decimal", "coord")) -> DataFrame:
    """Type the data lines of one file kind by position; mark rejected lines.

    A line is rejected when its field count is not one of ``widths``, its quoting
    is broken, or a non-empty field fails its type; all typed columns of a
    rejected line are null. Each field is typed once, before lines are judged.
    The quoting check stands beside the typed fields because its array function
    keeps Spark from fusing them into one method, too long for the JVM to compile.
    """
    keep = [c for c in lines.columns if c not in ("text",)]
    raws = {name: FX.field(F.col("_f"), i + 1) for i, (name, _) in enumerate(layout)}
    rows = (data_lines(lines, file)
            .select(*keep, "text", FX.split_fields("text").alias("_f"))
            .select(*keep, "_f", FX.quoting_ok("text").alias("_quoted_well"),
                    *[F.when(raws[name] != "", _typed(raws[name], kind)).alias(name) for name, kind in layout]))
    n = F.size("_f")
    bad = ~n.isin(widths) | ~F.col("_quoted_well")
    for name, kind in layout:
        if kind in typed_kinds:
            bad = bad | FX.type_failed(raws[name], F.col(name))
    return (rows.select(*keep, *[name for name, _ in layout], n.alias("n_fields"),
                        F.coalesce(bad, F.lit(True)).alias("rejected"))
            .select(*keep, *[F.when(~F.col("rejected"), F.col(name)).alias(name) for name, _ in layout],
                    "n_fields", "rejected"))


def prices_scan(lines: DataFrame) -> DataFrame:
    """Type every price line into the 17 price columns (promotions included)."""
    return _scan(lines, S.PRODUCT_FILE, S.PRICE_COLUMNS, [17])


def stores_scan(lines: DataFrame) -> DataFrame:
    """Type every store line into the 21 store columns; coordinates to 6 places."""
    return _scan(lines, S.STORE_FILE, S.STORE_COLUMNS, [21])


def banners_scan(lines: DataFrame) -> DataFrame:
    """Type every merchant-file line into one banner row; the 8th field is optional."""
    return _scan(lines, S.BANNER_FILE, S.BANNER_COLUMNS, [7, 8])


# ----------------------------------------------------------------- gating

def _typed_keys(typed: DataFrame, key: list[str], tag: int) -> DataFrame:
    """(dump, dataset, tag, rejected, k1..k4, _null) for one typed table.

    Missing key parts are -1 so that the three tables' keys fit one layout;
    ``_null`` marks a key with a null part.
    """
    null_part = F.lit(False)
    for k in key:
        null_part = null_part | F.col(k).isNull()
    parts = [F.col(k).cast("long") for k in key] + [F.lit(-1).cast("long")] * (4 - len(key))
    return typed.select(*DATASET, F.lit(tag).alias("tag"), "rejected",
                        *[p.alias(f"k{i + 1}") for i, p in enumerate(parts)], null_part.alias("_null"))


def _accept_in_name_order(rows: DataFrame) -> DataFrame:
    """Accept valid datasets of each dump in name order unless they share a key with an accepted one.

    ``rows`` has one row per dataset with ``valid`` and ``earlier`` (the valid
    datasets of its dump sorting before it that share a key with it). The
    datasets of a dump are folded in name order with ``aggregate``, carrying
    the names accepted so far; the list per dump is bounded by the number of
    datasets in a dump. A dataset's clash with the final accepted list is its
    clash at its turn, since ``earlier`` only names datasets before it.
    """
    item = F.struct("dataset", "valid",
                    F.coalesce("earlier", F.array().cast("array<string>")).alias("earlier"))
    per_dump = rows.groupBy("dump").agg(F.array_sort(F.collect_list(item)).alias("_l"))
    accepted = F.aggregate(
        "_l", F.array().cast("array<string>"),
        lambda acc, x: F.when(x["valid"] & (F.size(F.array_intersect(x["earlier"], acc)) == 0),
                              F.concat(acc, F.array(x["dataset"]))).otherwise(acc))
    return (per_dump.select("dump", accepted.alias("_acc"), F.explode("_l").alias("x"))
            .select("dump", F.col("x.dataset").alias("dataset"),
                    (F.size(F.array_intersect(F.col("x.earlier"), F.col("_acc"))) > 0).alias("overlap"),
                    F.array_contains(F.col("_acc"), F.col("x.dataset")).alias("accepted")))


def load_gate(datasets: DataFrame, lines_kept: DataFrame, prices: DataFrame,
              stores: DataFrame, banners: DataFrame) -> DataFrame:
    """Decide per dataset whether its three typed files may be written.

    ``datasets`` lists the non-skipped datasets; ``lines_kept`` their files
    (``dump, dataset, file``). A dataset is accepted when all three files are
    present, no line is rejected, no key repeats or has a null part inside it,
    and it shares no key with an accepted dataset of the same dump whose name
    sorts earlier. The three tables' keys are brought to one layout, so one
    aggregation counts rows and rejected lines, and one counts each key of a
    dump. Only rows whose key occurs again or has a null part are looked at by
    dataset; all others can neither repeat nor be shared.
    Datasets sharing keys are paired per distinct list of holders, not per
    key, so the pairs are bounded by the datasets of a dump however many keys
    they share. The in-order resolution folds each dump's datasets in name
    order. The typed row counts (``n_prices``, ``n_stores``, ``n_banners``)
    come along for the manifest.
    """
    present = (lines_kept.select(*DATASET, "file").distinct()
               .groupBy(*DATASET).agg(F.collect_set("file").alias("_files")))
    keyed = (_typed_keys(prices, S.PRICE_KEY, 0)
             .unionByName(_typed_keys(stores, S.STORE_KEY, 1))
             .unionByName(_typed_keys(banners, S.BANNER_KEY, 2)))
    counts = keyed.groupBy(*DATASET).agg(
        F.count_if(F.col("rejected")).alias("bad_rows"),
        *[F.count_if(F.col("tag") == t).alias(f"n_{n}") for t, n in enumerate(("prices", "stores", "banners"))])
    key = ["dump", "tag", "k1", "k2", "k3", "k4"]
    whole = keyed.filter(~F.col("rejected") & ~F.col("_null"))
    again = staged(whole.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1").select(*key))
    per_key = staged(whole.join(bounded_broadcast(again), key, "left_semi")
                     .unionByName(keyed.filter(~F.col("rejected") & F.col("_null")))
                     .groupBy(*DATASET, *key[1:], "_null").agg(F.count(F.lit(1)).alias("_n")))
    dups = per_key.groupBy(*DATASET).agg(
        F.count_if(F.col("_null") | (F.col("_n") > 1)).alias("dup_keys"))
    required = F.array(*[F.lit(f) for f in S.REQUIRED_FILES])
    local = (
        datasets.select(*DATASET)
        .join(present, DATASET, "left")
        .join(counts, DATASET, "left")
        .join(dups, DATASET, "left")
        .select(
            *DATASET,
            F.coalesce(F.size(F.array_except(required, F.coalesce("_files", F.array()))) == 0,
                       F.lit(False)).alias("files_ok"),
            *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
              for c in ("bad_rows", "dup_keys", "n_prices", "n_stores", "n_banners")],
        )
        .withColumn("valid", F.col("files_ok") & (F.col("bad_rows") == 0) & (F.col("dup_keys") == 0))
    )
    # Holders of each key shared by two or more valid datasets of one dump;
    # then, per distinct holder list, each holder with those sorting before it.
    valid_ds = local.filter("valid").select(*DATASET)
    shared = (
        per_key.filter(~F.col("_null")).join(valid_ds, DATASET, "left_semi")
        .groupBy("dump", "tag", "k1", "k2", "k3", "k4")
        .agg(F.array_sort(F.collect_set("dataset")).alias("_ds"))
        .filter(F.size("_ds") > 1)
        .select("dump", "_ds").distinct()
    )
    pairs = (
        shared.select("dump", F.posexplode("_ds").alias("_pos", "dataset"), "_ds")
        .filter(F.col("_pos") > 0)
        .select("dump", "dataset", F.explode(F.slice("_ds", 1, F.col("_pos"))).alias("_earlier"))
        .groupBy(*DATASET).agg(F.collect_set("_earlier").alias("earlier"))
    )
    resolved = _accept_in_name_order(local.join(pairs, DATASET, "left").select(*DATASET, "valid", "earlier"))
    return local.join(resolved, DATASET).select(
        *DATASET, "files_ok", "bad_rows", "dup_keys", "overlap", "accepted",
        "n_prices", "n_stores", "n_banners")


# ------------------------------------------------------------------ catalog

def clean_description(c):
    """Tabs become spaces, then leading and trailing spaces go."""
    return F.trim(F.translate(c, "\t", " "))


def product_catalog(wide_prices: DataFrame, dataset_dates: DataFrame,
                    order_by_dump: bool = False) -> DataFrame:
    """Per merchant and product, the text attributes of its earliest price line.

    Earliest is by (dataset_date, dataset, line_no), or with ``order_by_dump``
    by (dump, dataset_date, dataset, line_no), which is what merging dumps one
    at a time in name order gives. ``first_dump`` tells where the row came from.
    """
    order = (["dump"] if order_by_dump else []) + ["dataset_date", "dataset", "line_no"]
    rows = (
        wide_prices.filter(~F.col("rejected"))
        .join(dataset_dates.select(*DATASET, "dataset_date"), DATASET)
        .filter(F.col("id_comercio").isNotNull() & F.col("id_producto").isNotNull())
    )
    values = [
        clean_description(F.col("productos_descripcion")).alias("productos_descripcion"),
        F.trim(F.col("productos_marca")).alias("productos_marca"),
        F.col("productos_unidad_medida_presentacion"),
        F.col("productos_unidad_medida_referencia"),
        F.col("productos_cantidad_presentacion"),
        F.col("productos_cantidad_referencia"),
        F.col("dump").alias("first_dump"),
    ]
    picked = (
        rows.groupBy("id_comercio", "id_producto")
        .agg(F.min_by(F.struct(*values), F.struct(*order)).alias("_v"))
    )
    return picked.select("id_comercio", "id_producto", "_v.*")


def product_catalog_merge(old: DataFrame | None, new: DataFrame) -> DataFrame:
    """Insert-if-absent: products already in the catalog are never updated."""
    if old is None:
        return new
    key = ["id_comercio", "id_producto"]
    return old.unionByName(new.join(old.select(*key), key, "left_anti"), allowMissingColumns=True)


# DuckDB statement of the completeness check over the file table, used to test it.
DIRECTORY_COMPLETENESS_SQL = """
WITH d AS (
  SELECT dump, dataset, list(DISTINCT file) AS present
  FROM feed_files
  WHERE file IN ('productos.csv', 'sucursales.csv', 'comercio.csv')
  GROUP BY dump, dataset),
m AS (
  SELECT dump, dataset,
         list_sort(list_filter(['comercio.csv', 'productos.csv', 'sucursales.csv'],
                               lambda x: NOT list_contains(present, x))) AS missing
  FROM d)
SELECT dump, dataset, missing, len(missing) = 0 AS complete,
       bool_or(len(missing) = 0) OVER (PARTITION BY dump) AS dump_valid
FROM m
"""


# DuckDB statements of the ingestion steps over the raw line table, used to test them.
_IGNORED_LINE = """(regexp_replace(text, '&#032;|[ \\x00]', '', 'g') = ''
     OR (NOT regexp_matches(text, '[|;]') AND regexp_matches(text, '^"?([uUúÚ]|Ãš)(?i:ltima)')))"""

_DATASET_CUITS = """cuits AS (
  SELECT dump, dataset, NULLIF(trim(regexp_split_to_array(arg_min(text, line_no), '[|;]')[3]), '') AS cuit
  FROM feed_lines WHERE file = 'comercio.csv' AND line_no > 1 AND NOT """ + _IGNORED_LINE + """
  GROUP BY dump, dataset)"""

LINES_WITHOUT_FOOTERS_SQL = """
SELECT dump, dataset, file, line_no, text FROM feed_lines WHERE NOT """ + _IGNORED_LINE

DATASETS_FROM_NAMES_SQL = """
SELECT DISTINCT dump, dataset,
       TRY_CAST(NULLIF(regexp_extract(dataset, 'comercio-sepa-([0-9]+)', 1), '') AS INTEGER) AS id_comercio,
       list_filter(list_transform(regexp_extract_all(dataset, '([0-9]{4}-[0-9]{2}-[0-9]{2})', 1),
                                  lambda x: try_strptime(x, '%Y-%m-%d')::DATE),
                   lambda x: x IS NOT NULL)[1] AS dataset_date,
       list_filter(list_transform(regexp_extract_all(dump, '([0-9]{4}-[0-9]{2}-[0-9]{2})', 1),
                                  lambda x: try_strptime(x, '%Y-%m-%d')::DATE),
                   lambda x: x IS NOT NULL)[1] AS snapshot_date
FROM feed_lines WHERE file = 'productos.csv'
"""

BLOCKED_DATASETS_SQL = "WITH " + _DATASET_CUITS + """,
ds AS (SELECT DISTINCT dump, dataset FROM feed_lines WHERE file = 'productos.csv'),
bl AS (SELECT cuit, min(reason) AS reason FROM merchant_rules WHERE rule = 'block' GROUP BY cuit)
SELECT ds.dataset, c.cuit, bl.cuit IS NOT NULL AS skipped, bl.reason
FROM ds LEFT JOIN cuits c USING (dump, dataset) LEFT JOIN bl ON bl.cuit = c.cuit
"""

FIRST_LINE_PER_RAW_KEY_SQL = "WITH " + _DATASET_CUITS + """,
p AS (SELECT l.dump, l.dataset, l.line_no, l.text,
             c.cuit IN (SELECT cuit FROM merchant_rules WHERE rule = 'dedup') AS dd
      FROM feed_lines l LEFT JOIN cuits c USING (dump, dataset)
      WHERE l.file = 'productos.csv' AND NOT """ + _IGNORED_LINE + """),
k AS (SELECT *, row_number() OVER (PARTITION BY dump, dataset,
          array_to_string(string_split(text, '|')[1:4], '|') ORDER BY line_no) AS rn FROM p)
SELECT dataset, line_no, text FROM k WHERE NOT coalesce(dd, false) OR rn = 1
"""
