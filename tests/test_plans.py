"""How the shared stages run: compiled code, scans and shuffles."""

import contextlib
import io
import re
from urna.plans.results import Results, reduce_to_fact, seen_parties

from table_folder import data_dir

# The Java compiler leaves longer methods, counted in bytes, to the interpreter.
LONGEST_COMPILED = 8000


def _explained(df, mode=None):
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        df.explain(mode) if mode else df.explain()
    return text.getvalue()


def test_cleaning_of_results_is_short_enough_to_be_compiled(spark):
    staged = Results(spark, data_dir("sf0.001")).staged
    # An adaptive plan shows its code only once it has run.
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        code = _explained(reduce_to_fact(staged), "codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", code)]
    assert sizes and max(sizes) < LONGEST_COMPILED


def test_fact_rows_are_sorted_by_table_first_and_trimmed_once(spark):
    plan = _explained(reduce_to_fact(Results(spark, data_dir("sf0.001")).staged))
    sorts = re.findall(r"Sort \[(\w+)#", plan)
    assert sorts and set(sorts) == {"mesa_id"}
    assert len(re.findall(r"trim\(circuito_id#", plan)) == 1


def test_parties_are_named_in_one_scan_of_the_results(spark):
    plan = _explained(seen_parties(Results(spark, data_dir("sf0.001")).staged))
    assert len(re.findall(r"FileScan parquet .*poll_results\.parquet", plan)) == 1
