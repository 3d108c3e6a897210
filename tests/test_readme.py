"""Check that the README stays in sync with the code."""

import re
from pathlib import Path

from stratafold.plans import catalog

README = (Path(__file__).parents[1] / "README.md").read_text()


def test_every_query_is_listed():
    assert [
        name for name in catalog.get_all_queries() if f"`{name}`" not in README
    ] == []


def test_example_runs_on_non_taxi_data(spark, capsys):
    # Synthetic customer data.
    customers = spark.range(400).selectExpr(
        "id AS customer_id",
        "int(20 + id % 50) AS age",
        "id * 7 % 90 / 3 AS spend",
        "IF(id % 3 = 0, 'basic', 'plus') AS plan",
        "int(id % 50 < 15) AS churned",
    )
    (example,) = re.findall(r"```python\n(.*?)```", README, re.DOTALL)
    exec(example, {"spark": spark, "customers": customers})
    stdout = capsys.readouterr().out
    assert all(
        column in stdout for column in ("auc_roc_train", "std_error", "positive_share")
    )
