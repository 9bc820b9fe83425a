"""Leak-safe train / test / validation split of the clean project table.

1. Draw ceil(0.1 n) projects of each outcome for validation.
2. A drawn project whose country, category or blurb length occurs in no
   undrawn project goes back to the pool (null equals null).
3. From the pool draw ceil(0.2 m) of each outcome for test; the rest train.
4. A test project whose value of one of those keys occurs in no train
   project goes back to train.

Laws: validation keys occur in train or test, test keys occur in train, and
the same seed gives the same split.  Draws use hash order (``sampling``), so
the split is independent of partitioning and input order.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundscope.operators.sampling import seen_flags, stratified_flag, stratified_members

PROTECTED = ("location_country", "category_name", "blurb_length")
SPLITS = ("train", "test", "validation")


def _all_seen(columns: Sequence[str]):
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(f"seen_{c}")
    return cond


def assign_splits(clean: DataFrame, seed: int = 1, validation_fraction="0.1",
                  test_fraction="0.2", protected: Sequence[str] = PROTECTED,
                  outcome: str = "binary_state", id_col: str = "project_id") -> DataFrame:
    """Clean rows with a ``split`` column (train / test / validation).

    The result is checkpointed: later jobs read it several times and the
    draws involve sorts that should not be repeated.
    """
    protected = list(protected)
    seen_cols = [f"seen_{c}" for c in protected]
    # The draws read the table several times; materialise it once.
    clean = clean.checkpoint(eager=True)
    first = stratified_flag(clean, id_col, outcome, Decimal(str(validation_fraction)),
                            f"{seed}:validation", "v_drawn")
    first = seen_flags(first, first.filter(~F.col("v_drawn")), protected)
    staged = first.withColumn("v_keep", F.col("v_drawn") & _all_seen(protected)).drop(*seen_cols)
    validation = staged.filter("v_keep").drop("v_drawn", "v_keep").withColumn("split", F.lit("validation"))
    pool = staged.filter(~F.col("v_keep")).drop("v_drawn", "v_keep")
    second = stratified_flag(pool.checkpoint(eager=True), id_col, outcome,
                             Decimal(str(test_fraction)), f"{seed}:test", "t_drawn")
    second = seen_flags(second, second.filter(~F.col("t_drawn")), protected)
    rest = second.withColumn(
        "split", F.when(F.col("t_drawn") & _all_seen(protected), F.lit("test")).otherwise(F.lit("train"))
    ).drop("t_drawn", *seen_cols)
    return validation.unionByName(rest).checkpoint(eager=True)


def leak_rows(assigned: DataFrame, protected: Sequence[str] = PROTECTED,
              id_col: str = "project_id") -> DataFrame:
    """Holdout rows whose key value is unseen where it is judged.

    Validation rows are judged against train and test rows, test rows
    against train rows.  One row per (project, column).
    """
    out = None
    train = assigned.filter(F.col("split") == "train")
    train_test = assigned.filter(F.col("split").isin("train", "test"))
    for split, reference in (("validation", train_test), ("test", train)):
        rows = seen_flags(assigned.filter(F.col("split") == split), reference, protected)
        for c in protected:
            part = rows.filter(~F.col(f"seen_{c}")).select(
                id_col, "split", F.lit(c).alias("column_name"))
            out = part if out is None else out.unionByName(part)
    return out


def ladder_members(assigned: DataFrame, seed: int = 1,
                   fractions: Sequence[str] = ("0.01", "0.1", "0.3"),
                   outcome: str = "binary_state", id_col: str = "project_id") -> DataFrame:
    """Nested stratified subsets of the train rows, exactly ceil(p n) per outcome."""
    train = assigned.filter(F.col("split") == "train").select(id_col, outcome)
    return stratified_members(train, id_col, outcome, f"{seed}:ladder", fractions).select(id_col, "fraction")
