"""Expression helpers for delimited feed lines."""

from pyspark.sql import functions as F

from shelfprice.functions import fields as FX


def test_split_keeps_empty_fields_and_quotes(spark):
    df = spark.createDataFrame([("a|b||",), ('x|"p|q"|"say ""hi"""',), ('bad|"open',)], ["t"])
    out = [r.f for r in df.select(FX.split_fields("t").alias("f")).collect()]
    assert out[0] == ["a", "b", "", ""]
    assert out[1] == ["x", "p|q", 'say "hi"']
    ok = [r.ok for r in df.select(FX.quoting_ok("t").alias("ok")).collect()]
    assert ok == [True, True, False]


def test_typing_rounds_half_up_and_rejects_bad_numbers(spark):
    df = spark.createDataFrame([("1.005",), ("1,5",), ("100000000",), ("",), (" 12 ",), ("7.79E+12",)], ["v"])
    got = [(r.d, r.i) for r in df.select(FX.as_decimal(F.col("v")).alias("d"),
                                         FX.as_int(F.col("v"), "bigint").alias("i")).collect()]
    assert str(got[0][0]) == "1.01"
    assert got[1] == (None, None)
    assert got[2][0] is None and got[2][1] == 100000000
    assert got[3] == (None, None)
    assert got[4][1] == 12
    assert got[5][1] is None


def test_footer_and_blank_lines(spark):
    lines = ["", "   ", "&#032;", "\x00", "Última actualización: x", '"ÚLTIMA ACTUALIZACIÓN: y"',
             "Ãšltima actualizaciÃ³n: z", "ultima actualizacion: w", "10|ultima|x", "Ultra"]
    df = spark.createDataFrame([(t,) for t in lines], ["text"])
    got = [r.d for r in df.select(FX.is_blank_or_footer("text").alias("d")).collect()]
    assert got == [True, True, True, True, True, True, True, True, False, False]


def test_dates_and_merchant_from_names(spark):
    df = spark.createDataFrame([("sepa_1_comercio-sepa-10_2024-13-01_2024-09-01_06-00-00",),
                                ("nodate_comercio-sepa-x",)], ["n"])
    got = df.select(FX.first_date_in("n").alias("d"), FX.merchant_id_in("n").alias("m")).collect()
    assert str(got[0].d) == "2024-09-01" and got[0].m == 10
    assert got[1].d is None and got[1].m is None


def test_fields_of_a_line_without_quotes_are_not_unquoted_one_by_one(spark):
    df = spark.createDataFrame([("a|b",), ('a|"b"',), (None,)], ["t"])
    plan = df.select(FX.split_fields("t").alias("f"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Contains(t") < plan.index("transform(")
    assert [r.f for r in df.select(FX.split_fields("t").alias("f")).collect()] == [["a", "b"], ["a", "b"], None]
