"""Streams whose rows land in any order, stopped and restarted between the parts."""

from pyspark.sql import functions as F

from conftest import duck, rows
from shelfprice.plans.feed import feed_load_snapshots
from shelfprice.plans.feed_load import lake_table
from shelfprice.sources.tables import read_table
from shelfprice.streaming.feed_ingest import ingested_manifest, stream_feed_ingest
from shelfprice.streaming.price_drops import PRICES_BELOW_THE_ONE_BEFORE_SQL, price_drops, stream_price_drops


def test_price_drops_in_any_order(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.01"
    hosts = read_table(spark, root, "retailer_hosts")
    obs = read_table(spark, root, "observations")
    tables = ["observations", "retailer_hosts"]
    want = sorted((r[:3] + r[4:] for r in duck(root, PRICES_BELOW_THE_ONE_BEFORE_SQL, tables)), key=repr)
    assert want
    source, state = str(tmp_path / "in"), str(tmp_path / "state")
    # The newest third first, then rows from everywhere, some of which had landed before.
    newest = obs.agg(F.percentile("id", 0.6)).first()[0]
    parts = [obs.filter(F.col("id") > newest), obs.filter((F.col("id") <= newest) & (F.col("id") % 2 == 0)),
             obs.filter(F.col("id") % 3 > 0), obs.filter(F.col("id") % 3 == 0)]
    for n, part in enumerate(parts):
        part.coalesce(1).write.parquet(f"{source}/{n}")
        stream_price_drops(spark, f"{source}/*", hosts, state, str(tmp_path / "checkpoint")).awaitTermination()
    assert rows(price_drops(spark, state), ["id", "ean", "retailer", "precio_centavos", "prev_centavos"]) == want


def test_feed_lines_in_any_order(spark, small, tmp_path):
    """Each line of a dump lands in one of two parts, whatever its place in its file."""
    lines = read_table(spark, small, "feed_lines")
    dumps = sorted(r.dump for r in lines.select("dump").distinct().collect())[:1]
    lines = lines.filter(F.col("dump").isin(dumps))
    part = F.abs(F.xxhash64("dataset", "file", "line_no")) % 2
    for n in (1, 0):
        lines.filter(part == n).coalesce(1).write.parquet(str(tmp_path / "in" / str(n)))
        stream_feed_ingest(spark, str(tmp_path / "in" / "*"), read_table(spark, small, "merchant_rules"),
                           str(tmp_path / "lake"), str(tmp_path / "checkpoint")).awaitTermination()
    columns = ["dataset", "status", "reason", "n_prices", "n_stores", "n_banners"]
    want = feed_load_snapshots(spark, small).filter(F.col("dump").isin(dumps))
    assert rows(ingested_manifest(spark, str(tmp_path / "lake")), columns) == rows(want, columns)
    assert lake_table(spark, str(tmp_path / "lake"), "prices").count() == want.agg(F.sum("n_prices")).first()[0]
