"""The physical plans keep their scale properties: pushdown, pruning, no Python."""

from convfunnel.jobs.inputs import Inputs
from convfunnel.plans import feeds


def _plan(df) -> str:
    """The formatted physical plan, as ``df.explain("formatted")`` prints it."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_time_range_and_columns_reach_the_scan(spark, data_root):
    events = Inputs(spark, f"{data_root}/sf0.01").events()
    plan = _plan(feeds.primary_click_feed(events, None, "20240114"))
    assert "GreaterThanOrEqual(conversionTimestamp,2024-01-07 00:00:00.0)" in plan
    assert "LessThanOrEqual(conversionTimestamp,2024-01-14 00:00:00.0)" in plan
    schemas = [line for line in plan.split("\n") if line.startswith("ReadSchema")]
    assert schemas and all("floodlightEventRequestString" not in line for line in schemas)


def test_feeds_run_without_python(spark, data_root):
    events = Inputs(spark, f"{data_root}/sf0.01").events()
    for df in (
        feeds.primary_click_feed(events, None, "20240114"),
        feeds.merged_click_feed(events, "20240114"),
    ):
        plan = _plan(df)
        assert "Python" not in plan and "ArrowEval" not in plan


def test_ledger_update_reads_two_columns(spark, data_root):
    inputs = Inputs(spark, f"{data_root}/sf0.01")
    feed = spark.createDataFrame([("g",)], "gclid string")
    plan = _plan(feeds.ledger_update(inputs.history(), feed))
    for line in plan.split("\n"):
        if "ReadSchema" in line:
            schema = line.split("ReadSchema:")[1]
            assert "conversionTimestamp" not in schema and "floodlightActivity" not in schema


def test_scans_produce_file_metadata_only_for_source(spark, data_root):
    inputs = Inputs(spark, f"{data_root}/sf0.01")
    feed = spark.createDataFrame([("g",)], "gclid string")
    for df in (
        feeds.primary_click_feed(inputs.events(), None, "20240114"),
        feeds.ledger_update(inputs.history(), feed),
    ):
        plan = _plan(df)
        assert "row_index" not in plan and "file_path" not in plan
    plan = _plan(inputs.raw())
    assert "file_path" in plan and "row_index" not in plan


def test_suppression_scans_the_ledger_without_shuffling_it(spark, data_root):
    """The ledger meets the day's candidate users in a broadcast semi-join."""
    inputs = Inputs(spark, f"{data_root}/sf0.01")
    clicks = feeds.day_funnel(inputs.events(), "20240114").clicks
    plan = spark._jvm.PythonSQLUtils.explainString(
        feeds.primary_feed_rows(clicks, inputs.ledger_table())._jdf.queryExecution(), "simple"
    )
    ledger_scans = [i for i, line in enumerate(plan.split("\n")) if "ledger_users" in line and "FileScan" in line]
    assert ledger_scans
    assert "LeftSemi, BuildRight" in plan
