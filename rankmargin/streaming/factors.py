"""Online training of factor vectors from a stream of ratings.

Each micro-batch upserts only the vectors for the IDs it contains and reads only their hash buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankmargin.functions.hashing import hash_bucket
from rankmargin.functions.vectors import all_finite, vector_literal
from rankmargin.kernels.sgd import ConstantRule, DecayingRule
from rankmargin.operators.factorization.dsgd import (
    DEFAULT_BLOCKS,
    plan_strata,
    run_strata,
)
from rankmargin.operators.factorization.factors import FactorModel, cold_start_factors
from rankmargin.operators.factorization.online_users import update_users_online
from rankmargin.operators.factorization.ratings import (
    rating_counts,
    filter_valid_ratings,
)
from rankmargin.operators.factorization.sgd_tiles import sized_vectors
from rankmargin.plans.workspace import checkpoint
from rankmargin.sources.incremental import max_by_version
from rankmargin.streaming.plumbing import MicroBatchJob, BatchChanges, DeduplicationKey

# The initial vectors are committed under a batch ID that precedes the stream's first batch.
_SEED_BATCH = -1

# Part of the storage layout: must not change between restarts of a job.
ID_BUCKETS = 16


class UserFactorUpdater(MicroBatchJob):
    """Update user vectors with one constant-rate SGD step per positive rating; items stay fixed.

    Within a batch, ratings are applied in ``loaded_at``, ``rating_id`` order. If batches arrive in
    ``loaded_at`` order, the result is independent of batch boundaries. New users start at zero.
    """

    identity = DeduplicationKey("rating_id", "loaded_at")

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        model: FactorModel,
        rate: float = 0.0002,
        penalty: float = 0.02,
    ):
        super().__init__(spark, output, users=max_by_version("n_updates", "user_id"))
        self.tables.partitioning["users"] = hash_bucket(0, ID_BUCKETS, "user_id")
        self.items = model.items
        self.rule = ConstantRule(model.rank, rate, penalty)
        self.tables.add(
            _SEED_BATCH, {"users": model.users.selectExpr("*", "0L AS n_updates")}
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_valid_ratings(stream).filter("rating > 0").drop("rated_at")

    def process(self, batch: DataFrame, number: int) -> BatchChanges:
        ratings = batch.join(self.items, "item_id", "left_semi")
        user_ids = ratings.select("user_id").distinct()
        users = user_ids.join(
            self.tables.read("users", only=user_ids), "user_id", "left"
        ).select(
            "user_id",
            F.coalesce("factors", vector_literal([0] * self.rule.rank)).alias(
                "factors"
            ),
            F.zeroifnull("n_updates").alias("n_updates"),
        )
        order_by = ["loaded_at", "rating_id"]
        updated_users = update_users_online(
            checkpoint(users), ratings, order_by, self.rule, self.items
        )
        return BatchChanges({"users": updated_users})

    def users(self) -> DataFrame:
        return self.tables.read("users")


class StreamingDsgdTrainer(MicroBatchJob):
    """Train item and user factors with one stratified SGD epoch per batch, adding unseen IDs.

    Rating counts and the learning rate schedule carry over between batches. ``n_done`` is the
    initial model's position in that schedule, so that large early steps do not undo its training.
    """

    identity = DeduplicationKey("rating_id", "loaded_at")

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        model: FactorModel,
        decay: float = 0.5,
        penalty: float = 0.1,
        n_done: int = 10_000,
        num_blocks: int = DEFAULT_BLOCKS,
    ):
        super().__init__(spark, output, vectors=max_by_version("n", "side", "id"))
        self.tables.partitioning["vectors"] = hash_bucket(0, ID_BUCKETS, "id")
        self.rule = DecayingRule(model.rank, decay, penalty)
        self.newcomer = cold_start_factors(model)
        self.num_blocks = num_blocks
        initial_vectors = model.vectors().selectExpr("side", "id", "0L AS n", "factors")
        self.tables.add(_SEED_BATCH, {"vectors": initial_vectors}, n_done=n_done)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_valid_ratings(stream).drop("rated_at")

    def process(self, batch: DataFrame, number: int) -> BatchChanges:
        counts = rating_counts(batch).withColumnRenamed("n", "n_new")
        existing_vectors = self.tables.read("vectors", only=counts.select("side", "id"))
        vectors, size = sized_vectors(
            counts.join(existing_vectors, ["side", "id"], "left").withColumns(
                {
                    "n": F.expr("n_new + coalesce(n, 0)"),
                    "factors": F.coalesce("factors", self.newcomer),
                }
            )
        )
        n_ratings = batch.count()
        size = size._replace(ratings=n_ratings, hottest=min(size.hottest, n_ratings))
        strata = plan_strata("cyclic", self.num_blocks, self.num_blocks, seed=number)
        n_done = self.tables.facts()["n_done"]
        (epoch,) = run_strata(batch, vectors, size, strata, [self.rule], n_done)
        if not epoch.vectors.filter(~all_finite("factors")).isEmpty():
            raise FloatingPointError(
                f"Training diverged in batch {number}; nothing was stored"
            )
        return BatchChanges(
            {"vectors": epoch.vectors}, {"n_done": n_done + epoch.n_updates}
        )

    def vectors(self) -> DataFrame:
        """Return ``side``, ``id``, ``factors`` and ``n``, the number of ratings trained on."""
        return self.tables.read("vectors")
