"""Volunteer segmentation by activity level, time of day and attendance."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count, expr, lit

from musterbook.schemas import PERSON_KEY
from musterbook.scratch import checkpoint
from musterbook.sources.datasets import write_dataset

FEATURES = {
    "log_signups": "ln(count(*))",
    "log_days": "ln(count(DISTINCT shift_date))",
    "checkin_share": "count(checkin_raw) / count(*)",
    "morning_share": "count_if(start_min < 720) / count(*)",
}


def segment_volunteers(
    signups: DataFrame, output_dir: str, num_segments: int = 5, num_runs: int = 2
) -> DataFrame:
    """Cluster volunteers with k-means and write each segment's centroid and size to ``output_dir``.

    Many volunteers have identical features, so the model is fitted on distinct feature vectors
    weighted by volunteer count. The run with the lowest training cost is kept.
    """
    volunteers = checkpoint(
        signups.dropna(subset=["shift_date", "start_min"])
        .groupBy(*PERSON_KEY)
        .agg(*(expr(f"{sql} AS {name}") for name, sql in FEATURES.items()))
    )
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    profiles = checkpoint(assembler.transform(volunteers.groupBy(*FEATURES).count()))
    if profiles.isEmpty():
        assignments = volunteers.withColumn("segment", lit(0))
    else:
        kmeans = KMeans(
            k=num_segments, weightCol="count", predictionCol="segment", tol=1e-2
        )
        models = (kmeans.setSeed(seed).fit(profiles) for seed in range(num_runs))
        best_model = min(models, key=lambda model: model.summary.trainingCost)
        assignments = best_model.transform(assembler.transform(volunteers)).drop(
            "features"
        )

    centroids = assignments.groupBy("segment").agg(
        count("*").alias("people"), *(avg(name).alias(name) for name in FEATURES)
    )
    write_dataset(centroids, f"{output_dir}/centers")
    return assignments
