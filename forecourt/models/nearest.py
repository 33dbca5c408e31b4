"""K-nearest-neighbours regression, which predicts the mean label of the nearest training rows."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.models.learner import PREDICTION_COL, Learner
from forecourt.operators.neighbours import ROWS_PER_CELL, DonorPool
from forecourt.steps import Step


@dataclass
class NeighbourModel(Step):
    """Adds ``predicted`` and ``radius``, the Euclidean distance to the farthest neighbour used."""

    pool: DonorPool

    def _transform(self, df: DataFrame) -> DataFrame:
        neighbours_sql = self.pool.finds_for(PREDICTION_COL)
        output_cols = {
            PREDICTION_COL: F.expr(self.pool.mean_for(PREDICTION_COL)),
            "radius": F.expr(
                f"sqrt(array_max({neighbours_sql}.distance) * {len(self.pool.coordinates)})"
            ),
        }
        query_df = df.withColumn(PREDICTION_COL, F.expr("double(NULL)"))
        return self.pool.attach(query_df).withColumns(output_cols).drop("neighbours")


@dataclass
class NearestNeighbours(Learner):
    """Exact k-NN regressor over all training rows. Distance ties are broken by the lower key."""

    neighbours: int = 5
    cell_rows: int = ROWS_PER_CELL

    def _fit(self, train_df: DataFrame) -> NeighbourModel:
        donors_df = train_df.withColumn(PREDICTION_COL, F.col(self.label))
        return NeighbourModel(
            DonorPool.gather(
                donors_df,
                self.key,
                self.features,
                [PREDICTION_COL],
                self.neighbours,
                self.cell_rows,
            )
        )
