"""Train/test splits and cross-validation folds, derived from the hospital ID so they stay stable as data arrives."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _hospital_id_last_char() -> Column:
    return F.col("hospital_id").substr(-1, 1)


def assign_split() -> Column:
    """Assign about 20% of hospitals to 'test' and the rest to 'train'."""
    return F.when(_hospital_id_last_char().isin("0", "5"), "test").otherwise("train")


def fold(n_folds: int) -> Column:
    """Return the hospital's zero-based cross-validation fold."""
    return F.pmod(F.ascii(_hospital_id_last_char()), F.lit(n_folds))
