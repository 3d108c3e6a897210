"""Test that the package README and CLI stay in sync with the code."""

import re
from pathlib import Path

from stratafold.llm import queries
from stratafold.llm.__main__ import main
from stratafold.plans.catalog import get_topic_queries
from stratafold.sources.tables import read_input
from stratafold.sources.versions import read_table

README = Path(queries.__file__).with_name("README.md").read_text()


def test_every_query_is_listed():
    assert re.findall(r"^\| `(\w+)` \|", README, re.MULTILINE) == list(
        get_topic_queries(queries)
    )


def test_readme_example_runs(spark, tiny_dir, capsys):
    docs, labels = (
        read_input(spark, tiny_dir, name) for name in ("documents", "labels")
    )
    (example,) = re.findall(r"```python\n(.*?)```", README, re.DOTALL)
    exec(example, {"docs": docs, "labels": labels})
    assert re.search(r"(?s)if \w+ (>|<=) \d.*terms", capsys.readouterr().out)


def test_cli_applies_settings_and_writes_output(spark, tiny_dir, tmp_path):
    path_args = [f"--data={tiny_dir}", f"--output={tmp_path}"]
    main(["benchmark_contamination", *path_args, "--set", "window_words=1"])
    output_df = read_table(spark, f"{tmp_path}/benchmark_contamination")
    assert output_df.filter("contaminated").count() > 0.9 * output_df.count()
