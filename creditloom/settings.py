"""Model training configuration."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from creditloom.operators.clustering import NUM_CLUSTERS
from creditloom.operators.oversampling import ALLOCATION_STRATEGIES, kmeans_smote
from creditloom.operators.sampling import TEST_FRACTION, ClassCounts


@dataclass(frozen=True)
class Settings:
    """Settings for labelling, the train/test split, oversampling and the neural network.

    A card more than ``grace`` 30-day periods past due is a default, and ``test_share`` of people are held out.
    K-means SMOTE uses ``clusters`` and ``neighbours``, and ``sharing`` allocates synthetic rows by ``"defaulters"``
    or ``"sparsity"``. ``seed`` controls the split and oversampling; ``network_seed`` controls weight initialisation.
    """

    grace: int = 0
    test_share: float = TEST_FRACTION
    clusters: int = NUM_CLUSTERS
    neighbours: int = 10
    sharing: str = "defaulters"
    hidden_units: tuple[int, ...] = (25, 5)
    seed: int = 0
    network_seed: int = 125

    def __post_init__(self) -> None:
        if self.sharing not in ALLOCATION_STRATEGIES:
            raise ValueError(
                f"New rows are shared by {' or '.join(ALLOCATION_STRATEGIES)}, not by {self.sharing!r}."
            )

    def balanced(self, prepared_df: DataFrame, counts: ClassCounts) -> DataFrame:
        """Apply k-means SMOTE with these settings. The input must have a ``row_id`` column."""
        strategy = ALLOCATION_STRATEGIES[self.sharing]
        return kmeans_smote(
            prepared_df,
            "row_id",
            counts,
            self.clusters,
            self.neighbours,
            self.seed,
            strategy,
        )


DEFAULT_SETTINGS = Settings()
