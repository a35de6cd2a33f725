"""Next-day risk classifier: weighted boosted trees, walk-forward validation,
storage with the ordered feature names.

The three-class model is three one-versus-rest ensembles fitted with the fit's
balanced class weights; their probabilities are normalised to sum to one. All
fits, one for each fold and class, run side by side in one Spark job, each in a
task of its own. Before that, Spark merges training rows whose features fall into the same
bins, so what a fit takes is bounded by the bins and not by the rows.
"""

from __future__ import annotations

import datetime as dt
import json
import time
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators.dataset import MODEL_FEATURES, walk_forward_folds
from riskloom.operators.labels import CLASSES, risk_name
from riskloom.operators.metrics import log_loss
from riskloom.operators.trees import BoostingParams, Ensemble, Question, fit_classes
from riskloom.session import newest_version, ship_package

#: The number of the fit on all rows; folds count from 1.
FINAL = 0
_NODES = ("fit bigint, class int, treeID int, id int, prediction double, rawCount bigint, leftChild int, "
          "rightChild int, featureIndex int, threshold double")
_SCORES = ("p_low", "p_medium", "p_high")


@dataclass
class RiskModel:
    """Three one-versus-rest boosted ensembles and what they were trained on."""

    models: list[Ensemble]
    feature_names: list[str]
    trained_rows: int
    train_end: object = None
    version: str = "gbt-ovr"
    extra: dict = field(default_factory=dict)


def value_step(c: str) -> F.Column:
    """The number of the step that a value rounds to, on a scale that is even near 0 and has
    about a thousand steps for each factor of e further out. It is the same for all data."""
    x = F.col(c).cast("double")
    return F.round(F.signum(x) * F.asinh(F.abs(x) / 1e-4) * 1024)


def cuts_from_steps(at: np.ndarray) -> np.ndarray:
    """Cuts half-way between two steps, so a tiny change of a value moves it over none."""
    return np.unique(np.sinh((np.floor(at) + 0.5) / 1024) * 1e-4)


def _bin_edges(rows: DataFrame, names: Sequence[str], params: BoostingParams) -> dict[int, list[np.ndarray]]:
    """For each fit and feature, cuts that deal its rows evenly over the bins.

    Quantiles are taken of rounded values, of which there are few enough to count them all.
    """
    at = F.array(*[F.lit(i / params.max_bins) for i in range(1, params.max_bins)])
    found = rows.groupBy("fit").agg(*[F.percentile(value_step(c), at).alias(c) for c in names]).collect()
    return {r.fit: [cuts_from_steps(r[c]) for c in names] for r in found}


@dataclass
class Cells:
    """Training rows merged by fit, bins and label, the cuts between the bins, and the number
    of cells of each fit."""

    rows: DataFrame
    edges: dict[int, list[np.ndarray]]
    sizes: dict[int, int]


def _sizes(cells: DataFrame) -> dict[int, int]:
    return {r.fit: r["count"] for r in cells.groupBy("fit").count().collect()}


def merged_cells(rows: DataFrame, names: Sequence[str], params: BoostingParams = BoostingParams()) -> Cells:
    """Merge training rows (fit, features, risk_label) into cells for :func:`fit_cells`."""
    edges = _bin_edges(rows, names, params)

    @F.pandas_udf("array<int>")
    def bins(fit: pd.Series, *columns: pd.Series) -> pd.Series:
        out = np.zeros((len(fit), len(columns)), dtype=np.int32)
        for one in fit.unique():
            own = (fit == one).to_numpy()
            for i, column in enumerate(columns):
                out[own, i] = np.searchsorted(edges[one][i], column.to_numpy(dtype=float)[own])
        return pd.Series(list(out))

    binned = rows.select("fit", "risk_label", bins("fit", *[F.col(c).cast("double") for c in names]).alias("bins"))
    cells = binned.groupBy("fit", "risk_label", "bins").agg(F.count(F.lit(1)).alias("n")).persist()
    sizes = _sizes(cells)
    while full := [fit for fit, n in sizes.items() if n > params.max_cells]:
        edges |= {fit: [cuts[1::2] for cuts in edges[fit]] for fit in full}
        halved = F.when(F.col("fit").isin(full), F.transform("bins", lambda b: F.shiftright(b, 1))).otherwise(F.col("bins"))
        cells = cells.groupBy("fit", "risk_label", halved.alias("bins")).agg(F.sum("n").alias("n")).persist()
        sizes = _sizes(cells)
    return Cells(cells, edges, sizes)


def fit_cells(groups: Sequence[Cells], params: BoostingParams | Mapping[int, BoostingParams] = BoostingParams()
              ) -> dict[int, list[Ensemble]]:
    """One ensemble per class for every fit in ``groups``, whose fits have different numbers.

    Rows are weighted so that the classes present in a fit count the same. ``params`` are the
    settings of all fits, or of each by its number.
    """
    edges = {fit: own for cells in groups for fit, own in cells.edges.items()}
    sizes = {fit: n for cells in groups for fit, n in cells.sizes.items()}
    # The largest fits start first, so that none of them is left to run alone at the end.
    place = {fit: i * len(CLASSES) for i, fit in enumerate(sorted(sizes, key=lambda fit: (-sizes[fit], fit)))}
    if not edges:
        return {}
    ship_package(groups[0].rows.sparkSession)

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = list(batches)
        if not parts or not sum(map(len, parts)):
            return
        cells = pd.concat(parts, ignore_index=True)
        number, one = int(cells["fit"].iloc[0]), int(cells["class"].iloc[0])
        question = Question(np.stack(cells["bins"]), edges[number], cells["risk_label"].to_numpy(), cells["n"].to_numpy(), one)
        own = params if isinstance(params, BoostingParams) else params[number]
        nodes = fit_classes([question], len(CLASSES), own)[0].nodes()
        nodes.insert(0, "class", one)
        nodes.insert(0, "fit", number)
        yield nodes

    every = reduce(DataFrame.unionByName, [cells.rows for cells in groups])
    every = every.select("*", F.explode(F.array(*map(F.lit, CLASSES))).alias("class"))
    first = F.element_at(F.create_map(*[F.lit(x) for pair in place.items() for x in pair]), F.col("fit"))
    dealt = every.repartitionById(len(place) * len(CLASSES), (first + F.col("class")).cast("int"))
    # The settings bound the trees of a fit, whatever the number of its rows.
    return ensembles(dealt.mapInPandas(fit, _NODES).toArrow().to_pandas())


def ensembles(nodes: pd.DataFrame) -> dict[int, list[Ensemble]]:
    """The ensembles of each fit, in class order."""
    return {int(fit): [Ensemble.from_nodes(own[own["class"] == c]) for c in CLASSES]
            for fit, own in nodes.groupby("fit")}


def score_by_fit(rows: DataFrame, models: dict[int, list[Ensemble]], names: Sequence[str], fit) -> DataFrame:
    """Add the three probabilities by the model of each row's ``fit``, and the class."""
    ship_package(rows.sparkSession)
    sent = rows.sparkSession.sparkContext.broadcast(models)

    @F.pandas_udf(", ".join(f"{name} double" for name in _SCORES))
    def scores(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        for fits, *columns in batches:
            x, out = np.column_stack([c.to_numpy(dtype=float) for c in columns]), np.zeros((len(fits), len(CLASSES)))
            for one in fits.unique():
                own = (fits == one).to_numpy()
                out[own] = np.column_stack([1 / (1 + np.exp(-m.margins(x[own]))) for m in sent.value[one]])
            yield pd.DataFrame(out / out.sum(axis=1, keepdims=True), columns=list(_SCORES))

    scored = rows.withColumn("__p", scores(fit, *[F.col(n).cast("double") for n in names]))
    scored = scored.select(*rows.columns, *[F.col(f"__p.{name}") for name in _SCORES])
    pred = (F.when((F.col("p_low") >= F.col("p_medium")) & (F.col("p_low") >= F.col("p_high")), F.lit(0))
             .when(F.col("p_medium") >= F.col("p_high"), F.lit(1)).otherwise(F.lit(2)))
    return scored.withColumn("prediction", pred.cast("int"))


def predict(model: RiskModel, rows: DataFrame) -> DataFrame:
    """Predicted class, its name and the three class probabilities for every row."""
    scored = score_by_fit(rows, {FINAL: model.models}, model.feature_names, F.lit(FINAL))
    return scored.withColumn("risk_name", risk_name("prediction"))


@dataclass
class TrainingResult:
    model: RiskModel
    fold_metrics: DataFrame | None = None
    out_of_fold: DataFrame | None = None


def training_fingerprint(training: DataFrame, feature_names: Sequence[str]) -> dict:
    """Rows, last date and an order-independent hash of the training rows.

    ``bit_xor`` of a 64-bit row hash is one partial-aggregated pass and cannot
    overflow; it changes when any row is added, removed or altered.
    """
    names = list(feature_names)
    r = training.agg(F.count(F.lit(1)).alias("n"), F.max("date").alias("end"),
                     F.bit_xor(F.xxhash64("symbol", "date", *names, "risk_label")).alias("h")).first()
    return {"trained_rows": int(r.n), "train_end": str(r.end) if r.end is not None else None,
            "fingerprint": str(r.h)}


def train_risk_model(training: DataFrame, feature_names: Sequence[str] = MODEL_FEATURES,
                     params: BoostingParams = BoostingParams(), validate: bool = True) -> TrainingResult:
    """Fit on all rows and, with ``validate``, on the training dates of each fold.

    Validation rows are then scored by their fold's model, which saw only earlier
    dates (``out_of_fold``); ``fold_metrics`` has row counts, date bounds, accuracy
    and log loss of each fold.
    """
    names = list(feature_names)
    base = training.select("symbol", "date", *names, "risk_label").persist()
    ship_package(base.sparkSession)
    folds = walk_forward_folds(base.select("date"))
    rows = base.withColumn("fit", F.lit(FINAL).cast("long"))
    if validate:
        train = folds.filter(F.col("role") == "train").select("date", F.col("fold").cast("long").alias("fit"))
        rows = rows.unionByName(base.join(train, "date"))
    fitted = fit_cells([merged_cells(rows, names, params)], params)
    facts = training_fingerprint(base, names)
    end = dt.date.fromisoformat(facts["train_end"]) if facts["train_end"] else None
    model = RiskModel(fitted.pop(FINAL), names, facts["trained_rows"], end,
                      extra={"fingerprint": facts["fingerprint"], "settings": asdict(params)})
    if not validate:
        return TrainingResult(model)
    held_out = base.join(folds.filter(F.col("role") == "validation").select("date", "fold"), "date")
    scored = score_by_fit(held_out, fitted, names, F.col("fold")).persist()
    quality = scored.groupBy("fold").agg(
        F.count(F.lit(1)).alias("validation_rows"), F.min("date").alias("validation_start"),
        F.max("date").alias("validation_end"),
        F.avg((F.col("prediction") == F.col("risk_label")).cast("double")).alias("accuracy"),
        log_loss(scored).alias("log_loss"))
    before = base.join(folds.filter(F.col("role") == "train").select("date", "fold"), "date").groupBy("fold").agg(
        F.count(F.lit(1)).alias("train_rows"), F.max("date").alias("train_end"))
    metrics = before.join(quality, "fold").select(
        F.col("fold").cast("int").alias("fold"), "train_rows", "validation_rows", "train_end", "validation_start",
        "validation_end", "accuracy", "log_loss")
    out = scored.select("symbol", "date", F.col("fold").cast("int").alias("fold"),
                        F.col("risk_label").cast("int").alias("risk_label"), "prediction", *_SCORES)
    return TrainingResult(model, metrics, out)


# ---------------------------------------------------------------- storage


def save_model(spark: SparkSession, result: TrainingResult, location: str) -> None:
    """Store a model as a new version below ``location``.

    The description is written last, and readers take the newest version that has
    one, so a stopped run leaves the previous model in place.
    """
    model, version = result.model, f"{location}/v{time.time_ns():020d}"
    nodes = pd.concat([m.nodes().assign(**{"fit": FINAL, "class": c}) for c, m in zip(CLASSES, model.models)])
    order = [column.split()[0] for column in _NODES.split(", ")]
    spark.createDataFrame(pa.Table.from_pandas(nodes[order], preserve_index=False), _NODES).coalesce(1).write.parquet(f"{version}/trees")
    meta = {"feature_names": model.feature_names, "trained_rows": model.trained_rows,
            "train_end": str(model.train_end) if model.train_end is not None else None,
            "version": model.version, "validated": result.fold_metrics is not None,
            "fingerprint": model.extra.get("fingerprint"), "settings": model.extra.get("settings")}
    if result.fold_metrics is not None:
        result.out_of_fold.write.parquet(f"{version}/out_of_fold")
        result.fold_metrics.write.parquet(f"{version}/fold_metrics")
        found = spark.read.parquet(f"{version}/fold_metrics").select("fold", "accuracy").collect()
        meta["fold_accuracy"] = [r.accuracy for r in sorted(found)]
        meta["mean_fold_accuracy"] = sum(meta["fold_accuracy"]) / len(found) if found else None
    spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.text(f"{version}/meta")


def read_meta(spark: SparkSession, location: str) -> dict | None:
    """The description of the newest complete version, with its folder as ``path``."""
    found = newest_version(spark, f"{location}/v*/meta")
    if found is None:
        return None
    return json.loads(spark.read.text(found).first()[0]) | {"path": found.removesuffix("/meta")}


def load_model(spark: SparkSession, location: str) -> RiskModel:
    """The newest model stored below ``location``."""
    meta = read_meta(spark, location)
    if meta is None:
        raise FileNotFoundError(f"no risk model stored at {location}")
    models = ensembles(spark.read.schema(_NODES).parquet(f"{meta['path']}/trees").toArrow().to_pandas())[FINAL]
    end = dt.date.fromisoformat(meta["train_end"]) if meta["train_end"] else None
    return RiskModel(models, list(meta["feature_names"]), int(meta["trained_rows"]), end, meta["version"],
                     {"fingerprint": meta["fingerprint"], "settings": meta.get("settings")})
