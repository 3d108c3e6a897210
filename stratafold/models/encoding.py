"""Encoding of input columns into a model's feature vector.

The vector matches the output of Spark ML's ``StringIndexer``, ``OneHotEncoder`` and
``VectorAssembler``. It is built with one generated expression instead of their five calls per row,
because a random forest scans its input three times.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from stratafold.functions.numeric import is_finite
from stratafold.functions.syntax import names, quoted, text
from stratafold.operators.summaries import aggregate, aggregate_to_rows


@dataclass(frozen=True)
class FeatureSpec:
    """A model's numeric and low-cardinality categorical input columns.

    Each category label takes one vector slot, so more than ``max_labels`` in total is an error.
    ``log_scale`` log-transforms numeric features, so that outliers do not dominate a linear model.
    """

    numeric: tuple[str, ...]
    categorical: tuple[str, ...] = ()
    max_labels: int = 1000
    log_scale: bool = False

    @property
    def columns(self) -> tuple[str, ...]:
        """All input columns."""
        return (*self.categorical, *self.numeric)

    @property
    def is_complete(self) -> str:
        """SQL predicate that all numeric features are finite. Other rows never reach the model."""
        return _all_finite(self.numeric)

    def learn(self, df: DataFrame, weight: str = "1") -> FeatureEncoding:
        """Assign a slot to each category label in ``df``: most frequent first, then alphabetically.

        ``weight`` is a SQL expression for each row's frequency weight.
        """
        rows = []
        if self.categorical:
            string_casts = (
                f"string({name}) AS {name}" for name in names(self.categorical)
            )
            labels = df.selectExpr(*string_casts, f"{weight} AS _weight").unpivot(
                "_weight", list(self.categorical), "feature", "label"
            )
            counts = aggregate(
                labels.dropna(), ["feature", "label"], "sum(_weight) AS n_rows"
            )
            rows = counts.orderBy(counts["n_rows"].desc(), "label").take(
                self.max_labels + 1
            )
        if len(rows) > self.max_labels:
            raise ValueError(
                f"{self.categorical} hold more than {self.max_labels} labels"
            )
        vocab = {
            name: [r.label for r in rows if r.feature == name]
            for name in self.categorical
        }
        return FeatureEncoding(self.numeric, vocab, self.log_scale)


@dataclass(frozen=True)
class FeatureEncoding:
    """The feature vector layout: numeric features, then one-hot slots for each categorical column.

    An unseen label is encoded as all zeros.
    """

    numeric: Sequence[str]
    labels: Mapping[str, Sequence[str]]
    log_scale: bool = False

    @property
    def slots(self) -> dict[str, str]:
        """The SQL expression for each slot, keyed by column name or ``column=label``."""
        template = "signum({0}) * log1p(abs({0}))" if self.log_scale else "double({0})"
        return {name: template.format(quoted(name)) for name in self.numeric} | {
            f"{name}={label}": f"double(string({quoted(name)}) <=> {text(label)})"
            for name, labels in self.labels.items()
            for label in labels
        }

    def apply(self, df: DataFrame) -> DataFrame:
        """Drop rows with null or non-finite numeric features and add the ``features`` array."""
        valid_df = df.filter(_all_finite(self.numeric))
        return valid_df.selectExpr(
            "*", f"array({', '.join(self.slots.values())}) AS features"
        )


def count_skipped_by_class(
    df: DataFrame, features: FeatureSpec, label_col: str
) -> DataFrame:
    """Count rows skipped for null or non-finite numeric features per class, even an empty class.

    Also reports each class's proportion before and after filtering.
    """
    return aggregate_to_rows(
        df.selectExpr(f"{quoted(label_col)} AS y", f"{features.is_complete} AS kept"),
        (
            {
                label_col: f"{value}",
                "n_rows": f"count_if(y = {value})",
                "n_skipped": f"count_if(y = {value} AND NOT kept)",
                "n_kept": f"count_if(y = {value} AND kept)",
                "share_before": f"try_divide(count_if(y = {value}), count(1))",
                "share_after": f"try_divide(count_if(y = {value} AND kept), count_if(kept))",
            }
            for value in (0, 1)
        ),
    )


def _all_finite(columns: Sequence[str]) -> str:
    return f"({' AND '.join(['true', *map(is_finite, names(columns))])}) IS TRUE"
