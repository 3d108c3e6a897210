"""Check every query that has reference SQL against the result of that SQL in DuckDB."""

import importlib
import importlib.util
from functools import partial

import pytest

from stratafold.cluster import run_concurrently
from stratafold.evaluation.report import write_report
from stratafold.plans import catalog
from stratafold.plans.calibration import score_density
from stratafold.plans.runs import evaluation_report
from stratafold.sources.job_output import JobOutput
from stratafold.sources.tables import read_input
from stratafold.sources.versions import read_table
from tests.compare import assert_matches_sql, assert_same_rows, run_sql


def _load_statements() -> dict[str, str]:
    statements = {}
    for topic in catalog.TOPICS:
        if importlib.util.find_spec(f"{topic.__name__}_sql"):
            module_vars = vars(importlib.import_module(f"{topic.__name__}_sql"))
            statements |= {
                name: module_vars.get(name.upper())
                for name in catalog.get_topic_queries(topic)
            }
    return {name: statement for name, statement in statements.items() if statement}


STATEMENTS = _load_statements()

# Operators that would compare all pairs of rows, or run Python once per row.
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.fixture
def folders(tiny_dir, small_dir, awkward_dir, empty_dir):
    return [tiny_dir, small_dir, awkward_dir, empty_dir]


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(spark, folders, capsys, name):
    def check_query(data_dir):
        result = catalog.get_all_queries()[name](spark, data_dir)
        result.explain()
        assert_matches_sql(result, data_dir, STATEMENTS[name])

    run_concurrently(spark, [partial(check_query, data_dir) for data_dir in folders])
    plans = capsys.readouterr().out
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plans]


@pytest.mark.parametrize(
    "name",
    ["systematic_sample", "supervised_sample", "sample_month_coverage", "layer_counts"],
)
def test_query_matches_sql_when_population_exceeds_sample_size(spark, medium_dir, name):
    assert_matches_sql(
        catalog.get_all_queries()[name](spark, medium_dir), medium_dir, STATEMENTS[name]
    )


def test_report_tables_match_individual_queries(spark, awkward_dir, tmp_path):
    evaluation_report(spark, awkward_dir, str(tmp_path))
    tables_with_sql = {
        table_dir.name for table_dir in tmp_path.iterdir()
    } & STATEMENTS.keys()
    assert len(tables_with_sql) == 19
    for name in tables_with_sql:
        columns = run_sql(awkward_dir, STATEMENTS[name]).column_names
        stored_df = read_table(spark, f"{tmp_path}/{name}").select(*columns)
        assert_matches_sql(stored_df, awkward_dir, STATEMENTS[name])


def test_report_scans_held_out_scores_three_times(spark, tiny_dir, tmp_path, metered):
    held_out_df, get_scan_count = metered(read_input(spark, tiny_dir, "test_scores"))
    other_inputs = (
        read_input(spark, tiny_dir, name) for name in ("train_scores", "importances")
    )
    write_report(
        JobOutput(spark, str(tmp_path)), held_out_df, *other_inputs, by=["run_id"]
    )
    assert get_scan_count() == 3
    density = read_table(spark, f"{tmp_path}/score_density")
    assert_same_rows(density.toPandas(), score_density(spark, tiny_dir).toPandas())
