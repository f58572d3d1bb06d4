"""A workspace materialises each stage of the nightly job once per run.

Every stage (current lines, prepared lines, split, fitted features, models,
scored scenarios) is written as a Parquet table or a saved model under the
session's shared checkpoint folder and read back from there. Later stages
read the written table, so lineage stays short, a lost executor recomputes
at most one stage, and many report queries share one training run.
"""

from __future__ import annotations

import hashlib
import os
import threading
import uuid
from dataclasses import asdict
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from leadlane.config import CATEGORICAL_FEATURES, LABEL, NUMERIC_FEATURES, Defaults
from leadlane.session import shared_dir
from leadlane.sources.tables import read_order_lines, read_table, write_table

_RUN = uuid.uuid4().hex[:12]
_LOCK = threading.Lock()
# Optional session setting naming a run; a new label starts every stage afresh.
RUN_LABEL_CONF = "spark.leadlane.run"

_PACKAGE = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def _source_digest() -> str:
    """Digest of the library's own source, so outputs of other code are never reused."""
    h = hashlib.sha1()
    for root, _, files in sorted(os.walk(_PACKAGE)):
        for name in sorted(files):
            if name.endswith((".py", ".sql")):
                with open(os.path.join(root, name), "rb") as fh:
                    h.update(name.encode())
                    h.update(fh.read())
    return h.hexdigest()


def input_fingerprint(spark: SparkSession, data_dir: str) -> str:
    """Digest of every input file's path, size and modification time and of the code."""
    from leadlane.sources.tables import TABLE_NAMES, table_path

    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    h = hashlib.sha1(os.path.abspath(data_dir).encode())
    for name in TABLE_NAMES:
        p = jvm.org.apache.hadoop.fs.Path(table_path(data_dir, name))
        fs = p.getFileSystem(conf)
        if not fs.exists(p):
            h.update(f"{name}:absent".encode())
            continue
        files = fs.listFiles(p, True)
        states = []
        while files.hasNext():
            f = files.next()
            states.append(f"{f.getPath()}:{f.getLen()}:{f.getModificationTime()}")
        h.update(f"{name}:{sorted(states)}".encode())
    h.update(_source_digest().encode())
    return h.hexdigest()[:16]


# Parameters that only the ranking of candidates reads; another value reuses every stage before it.
SCORING = ("speed_weight", "top_n", "risk_penalty", "confidence_scale_days", "high_risk_threshold")
_WORKSPACES: dict[tuple[str, str, Defaults], "Workspace"] = {}


def _digest(values: list) -> str:
    return hashlib.sha1(repr(values).encode()).hexdigest()[:8]


def workspace_for(spark: SparkSession, data_dir: str, defaults: Defaults | None = None) -> "Workspace":
    """The workspace for one data folder, created on first use.

    Its folder is named by a fingerprint of the inputs, the library code,
    the parameters up to the models and the optional run label
    (spark.leadlane.run), and it resumes: a stage finished by an earlier run over
    the same inputs and code is read, not recomputed.
    """
    d = defaults or Defaults()
    label = spark.conf.get(RUN_LABEL_CONF, "") or ""
    params = _digest([label, *[(k, v) for k, v in asdict(d).items() if k not in SCORING]])
    tag = input_fingerprint(spark, data_dir) + "-" + params
    key = (spark.sparkContext.applicationId, tag, d)
    with _LOCK:
        if key not in _WORKSPACES:
            out_dir = os.path.join(shared_dir(spark), "leadlane", "stages", tag)
            _WORKSPACES[key] = Workspace(spark, data_dir, out_dir=out_dir, defaults=d, resume=True)
        return _WORKSPACES[key]


class Workspace:
    """Stage outputs of one run over one data folder."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        out_dir: str | None = None,
        defaults: Defaults | None = None,
        resume: bool = False,
    ) -> None:
        self.spark = spark
        self.resume = resume
        self.data_dir = data_dir
        self.defaults = defaults or Defaults()
        if out_dir is None:
            tag = hashlib.sha1(os.path.abspath(data_dir).encode()).hexdigest()[:10]
            out_dir = os.path.join(shared_dir(spark), "leadlane", f"run-{_RUN}", tag)
        self.out_dir = out_dir

    def path(self, name: str) -> str:
        """Location of a stage output inside the workspace."""
        return os.path.join(self.out_dir, name)

    def table(self, name: str) -> DataFrame:
        """An input table of the data folder."""
        if name == "order_lines":
            return read_order_lines(self.spark, self.data_dir)
        return read_table(self.spark, self.data_dir, name)

    def write(self, df, name: str) -> DataFrame:
        """Write a stage output and return it read back.

        df is a DataFrame or a function building it; a resumed workspace
        reads a stage that an earlier attempt finished (its _SUCCESS marker
        is present) without building the plan, which for some stages runs
        jobs of its own (bounds, the split cut).
        """
        if self.resume and self._finished(name):
            return self.spark.read.parquet(self.path(name))
        return write_table(df() if callable(df) else df, self.path(name))

    def _finished(self, name: str) -> bool:
        from leadlane.streaming.batches import path_exists

        return path_exists(self.spark, os.path.join(self.path(name), "_SUCCESS"))

    def save_model(self, model, name: str):
        """Save a fitted model, or load the one an earlier attempt saved when resuming."""
        from pyspark.ml import PipelineModel

        if self.resume and self._finished(os.path.join(name, "metadata")):
            return PipelineModel.load(self.path(name))
        model.write().overwrite().save(self.path(name))
        return model

    # Stages -------------------------------------------------------------

    @cached_property
    def current_lines(self) -> DataFrame:
        from leadlane.operators.current import current_order_lines

        return self.write(lambda: current_order_lines(self.table("order_lines")), "current_order_lines")

    @cached_property
    def clip_bounds(self) -> DataFrame:
        """One row of exact clip bounds, found once for all jobs that clamp."""
        from leadlane.operators.cleaning import clip_bounds_wide, clipped_values

        def build() -> DataFrame:
            # The search passes over the values twice, so their texts are parsed and written first.
            values = self.write(lambda: clipped_values(self.current_lines), "clipped_values")
            return clip_bounds_wide(values, self.defaults.clip_lower, self.defaults.clip_upper)

        return self.write(build, "clip_bounds")

    @cached_property
    def prepared(self) -> DataFrame:
        from leadlane.operators.cleaning import prepare_orders

        return self.write(
            lambda: prepare_orders(self.current_lines, self.table("assignments"), bounds=self.clip_bounds),
            "prepared_orders",
        )

    @cached_property
    def rejects(self) -> DataFrame:
        from leadlane.operators.cleaning import prepare_rejects

        return self.write(
            lambda: prepare_rejects(self.current_lines, self.table("assignments"), bounds=self.clip_bounds),
            "prepare_rejects",
        )

    @cached_property
    def split(self) -> DataFrame:
        from leadlane.operators.split import time_split

        columns = ("row_id", "ingested_at", "order_date", LABEL, *CATEGORICAL_FEATURES, *NUMERIC_FEATURES, "split")
        return self.write(
            lambda: time_split(self.prepared, self.defaults.train_ratio).select(*columns), "split_orders"
        )

    @cached_property
    def feature_stats(self):
        from leadlane.operators.features import learn_stats

        return learn_stats(self.split.where("split = 'train'"))

    @cached_property
    def feature_model(self):
        from leadlane.operators.features import feature_pipeline

        from pyspark.ml import PipelineModel

        if self.resume and self._finished("feature_model/metadata"):
            return PipelineModel.load(self.path("feature_model"))
        return self.save_model(feature_pipeline(self.feature_stats, self.split), "feature_model")

    @cached_property
    def featurized(self) -> DataFrame:
        """Key, split, lead time and feature vector of every prepared line."""
        return self.write(
            lambda: self.feature_model.transform(self.split).select(
                "row_id", "ingested_at", "split", LABEL, "features"
            ),
            "featurized_orders",
        )

    @cached_property
    def suite(self):
        """Fit the three models on the training rows and score them on the test rows."""
        from concurrent.futures import ThreadPoolExecutor

        from pyspark import StorageLevel
        from pyspark.ml import PipelineModel

        from leadlane.config import MODEL_ORDER
        from leadlane.operators.models import SuiteResult, fit_model, pick_champion, regression_metrics

        if self.resume and self._finished("leaderboard") and all(
            self._finished(f"models/{m}/metadata") for m in MODEL_ORDER
        ):
            board = self.spark.read.parquet(self.path("leaderboard"))
            models = {m: PipelineModel.load(self.path(f"models/{m}")) for m in MODEL_ORDER}
            champion = board.where("is_champion").first()["model"]
            return SuiteResult(models=models, leaderboard=board, champion=champion)
        train = self.featurized.where("split = 'train'")
        cores = self.spark.sparkContext.defaultParallelism
        if train.rdd.getNumPartitions() < cores:
            train = train.repartition(cores)
        train = train.persist(StorageLevel.MEMORY_AND_DISK)
        test = self.featurized.where("split = 'test'")

        def fit_and_score(name: str):
            if self.resume and self._finished(f"models/{name}/metadata"):
                model = PipelineModel.load(self.path(f"models/{name}"))
            else:
                model = self.save_model(fit_model(name, train, self.defaults), f"models/{name}")
            return name, model, regression_metrics(model.transform(test), name).first().asDict()

        # The three fits are independent Spark jobs; running them side by side
        # lets the boosting rounds, which are short sequential jobs, overlap
        # with the forest's heavier passes.
        try:
            with ThreadPoolExecutor(max_workers=self.defaults.parallel_fits) as pool:
                results = list(pool.map(fit_and_score, MODEL_ORDER))
        finally:
            train.unpersist()
        models = {name: model for name, model, _ in results}
        rows = [row for _, _, row in results]
        champion = pick_champion(rows)
        board = self.spark.createDataFrame(
            [{**r, "is_champion": r["model"] == champion} for r in rows],
            "model string, test_rows bigint, rmse double, mae double, r2 double, is_champion boolean",
        )
        board = self.write(board, "leaderboard")
        return SuiteResult(models=models, leaderboard=board, champion=champion)

    @cached_property
    def champion_model(self):
        """Feature pipeline and champion model as one PipelineModel, saved for scoring."""
        from pyspark.ml import PipelineModel

        model = PipelineModel(stages=[self.feature_model, self.suite.models[self.suite.champion]])
        if not (self.resume and self._finished("champion_model/metadata")):
            model.write().overwrite().save(self.path("champion_model"))
        return model

    @cached_property
    def factory_names(self) -> list[str]:
        from leadlane.operators.scenarios import factory_names

        return factory_names(self.table("factories"))

    @cached_property
    def scenario_totals(self) -> DataFrame:
        """Champion prediction totals per route and candidate factory."""
        from leadlane.operators.scenarios import scenario_totals

        return self.write(
            lambda: scenario_totals(self.prepared, self.factory_names, self.champion_model), "scenario_totals"
        )

    def recommendations(self, grain: tuple[str, ...] = ("product_name",)) -> DataFrame:
        """Recommendations at one grain, written once per run."""
        from leadlane.operators.scenarios import recommend

        cache = self.__dict__.setdefault("_recommendations", {})
        if grain not in cache:
            d = self.defaults
            def build():
                return recommend(
                    self.prepared,
                    self.scenario_totals,
                    list(grain),
                    d.speed_weight,
                    d.top_n,
                    d.risk_penalty,
                    d.confidence_scale_days,
                )

            scoring = _digest([getattr(d, name) for name in SCORING])
            cache[grain] = self.write(build, f"recommendations/{'__'.join(grain)}/{scoring}")
        return cache[grain]

    @cached_property
    def backtest(self) -> DataFrame:
        """How well the champion's kind of model predicts each year from those before it."""
        from leadlane.operators.backtest import lead_time_backtest

        return self.write(
            lambda: lead_time_backtest(self.prepared, self.suite.champion, self.defaults), "lead_time_backtest"
        )

    @cached_property
    def route_summary(self) -> DataFrame:
        from leadlane.operators.routes import route_summary

        return self.write(lambda: route_summary(self.prepared), "route_summary")

    @cached_property
    def route_clusters(self) -> DataFrame:
        from leadlane.operators.clusters import route_clusters

        d = self.defaults
        return self.write(
            lambda: route_clusters(self.route_summary, d.n_clusters, d.cluster_starts, d.seed),
            "route_clusters",
        )

    @cached_property
    def upload_parsed(self) -> DataFrame:
        from leadlane.operators.uploads import upload_lines_parse

        return self.write(lambda: upload_lines_parse(self.table("order_uploads")), "upload_lines")

    @cached_property
    def upload_quarantine(self) -> DataFrame:
        from leadlane.operators.uploads import upload_quarantine

        return self.write(lambda: upload_quarantine(self.table("order_uploads")), "upload_quarantine")

    @cached_property
    def merged_lines(self) -> DataFrame:
        from leadlane.operators.uploads import upload_merge_orders

        return self.write(lambda: upload_merge_orders(self.current_lines, self.upload_parsed), "merged_order_lines")
