"""Cross-fitting and holdout fitting of a learner on an applicant matrix.

One model per fold: preprocessing and model are fitted on the other folds,
the held-out fold gets out-of-fold (OOF) scores, and the unlabelled applicants
get the mean of the fold models' scores. The matrix is checkpointed once
(lineage cut in the shared checkpoint folder), each fold's assembled rows are
persisted while the models train, and all scores are checkpointed together.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.models.prepare import fit_preparation, fit_preparations
from riskloom.operators.auc import roc_auc
from riskloom.operators.clean import numeric_columns
from riskloom.operators.folds import stratified_holdout
from riskloom.session import shared_dir

KEY = "SK_ID_CURR"
LABEL = "TARGET"
NOT_FEATURES = (KEY, LABEL, "FOLD", "IN_HOLDOUT")

# A hook that, given the training rows of a fold, returns a function adding
# columns fitted on those rows (for example polynomial terms filled with
# training medians).
Augment = Callable[[DataFrame], Callable[[DataFrame], DataFrame]]


def feature_columns(matrix: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    skip = set(NOT_FEATURES) | set(exclude)
    return [c for c in numeric_columns(matrix) if c not in skip]


@dataclass
class FitResult:
    oof: DataFrame  # SK_ID_CURR, FOLD, SCORE for labelled applicants
    test: DataFrame  # SK_ID_CURR, SCORE for unlabelled applicants
    fold_auc: DataFrame  # FOLD, N_POS, N_NEG, AUC
    pooled_auc: float | None
    importance: DataFrame | None  # FEATURE, IMPORTANCE, FOLD
    rounds: list[int] = field(default_factory=list)
    curves: dict[int, list[tuple[int, float]]] = field(default_factory=dict)

    def scores(self) -> DataFrame:
        """One row per applicant: OOF score if labelled, fold-mean score otherwise."""
        return self.oof.select(KEY, "SCORE").unionByName(self.test.select(KEY, "SCORE"))


def _checkpointed(df: DataFrame) -> DataFrame:
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _importance_table(spark, features: Sequence[str], values: list[float] | None, fold: int):
    if values is None:
        return None
    rows = [(f, float(v), int(fold)) for f, v in zip(features, values)]
    return spark.createDataFrame(rows, "FEATURE string, IMPORTANCE double, FOLD int")


def _fit_fold(learner, train: DataFrame, valid: DataFrame | None, features, augment: Augment | None):
    if augment is not None:
        add = augment(train)
        train = add(train)
        valid = add(valid) if valid is not None else None
    else:
        add = None
    feats = list(features) + ([c for c in train.columns if c not in set(features) and c not in NOT_FEATURES
                                and c != "label"] if add else [])
    prep = fit_preparation(train, feats, learner.prep_mode)
    tr = prep.assemble(train.withColumn("label", F.col(LABEL).cast("double")), [KEY, "label"])
    tr = tr.persist(StorageLevel.MEMORY_AND_DISK)
    va = None
    if valid is not None:
        va = prep.assemble(valid.withColumn("label", F.col(LABEL).cast("double")), [KEY, "label"])
    return fit_models(learner, [(tr, va)])[0], prep, add, tr


def side_by_side(spark: SparkSession, run: Callable, items: Sequence) -> list:
    """``run`` for each item, all at once.

    An iterative fit is a chain of short jobs; several chains at once keep the executors busy.
    """
    with ThreadPoolExecutor(len(items)) as pool:
        return list(pool.map(inheritable_thread_target(spark)(run), items))


def fit_models(learner, frames: Sequence[tuple[DataFrame, DataFrame | None]]) -> list:
    """One model per (train, validation) pair, trained side by side."""
    if hasattr(learner, "fit_all"):
        return learner.fit_all(frames)
    return side_by_side(frames[0][0].sparkSession, lambda pair: learner.fit(*pair), frames)


def cross_fit(
    matrix: DataFrame,
    learner,
    folds: DataFrame,
    features: Sequence[str] | None = None,
    augment: Augment | None = None,
) -> FitResult:
    """Cross-fit ``learner`` over ``folds`` (SK_ID_CURR, FOLD) of the labelled rows.

    The matrix with its folds is checkpointed once. Each fold assembles all
    rows once with preprocessing fitted on its training rows (or once for all
    folds when nothing is fitted), trains on the other folds, and scores its
    own fold and the unlabelled rows from that one assembled frame.
    """
    spark = matrix.sparkSession
    features = list(features) if features is not None else feature_columns(matrix)
    base = _checkpointed(matrix.select(KEY, LABEL, *features).join(folds.select(KEY, "FOLD"), KEY, "left"))
    ks = sorted(r["FOLD"] for r in folds.select("FOLD").distinct().collect())
    in_train = F.col("FOLD").isNotNull() & F.col(LABEL).isNotNull()
    keep = [KEY, "FOLD", "label"]
    labelled_rows = base.withColumn("label", F.col(LABEL).cast("double"))

    shared = None
    if augment is None and learner.prep_mode == "constant":
        shared_prep = fit_preparation(base, features, "constant")
        shared = shared_prep.assemble(labelled_rows, keep).persist(StorageLevel.MEMORY_AND_DISK)
    elif augment is None:
        preps = fit_preparations(base.where(in_train), features, learner.prep_mode, ks)

    parts, imps, rounds, curves, cached, prepared = [], [], [], {}, [], []
    for f in ks:
        if shared is not None:
            assembled, prep = shared, shared_prep
        else:
            rows = labelled_rows
            if augment is None:
                prep = preps[f]
            else:
                train_rows = base.where(in_train & (F.col("FOLD") != f))
                add = augment(train_rows)
                train_rows, rows = add(train_rows), add(labelled_rows)
                feats = [*features, *(c for c in train_rows.columns if c not in set(features) and c not in NOT_FEATURES)]
                prep = fit_preparation(train_rows, feats, learner.prep_mode)
            assembled = prep.assemble(rows, keep).persist(StorageLevel.MEMORY_AND_DISK)
            cached.append(assembled)
        prepared.append((f, assembled, prep))
    models = fit_models(learner, [
        (rows.where(F.col("FOLD").isNotNull() & F.col("label").isNotNull() & (F.col("FOLD") != f)), rows.where(F.col("FOLD") == f))
        for f, rows, _ in prepared
    ])
    for (f, assembled, prep), model in zip(prepared, models):
        scored = model.score(assembled.where((F.col("FOLD") == f) | (F.col("FOLD").isNull() & F.col("label").isNull())))
        parts.append(scored.select(KEY, "FOLD", F.lit(f).alias("_FIT"), "SCORE"))
        imp = _importance_table(spark, prep.features, getattr(model, "importances", None), f)
        if imp is not None:
            imps.append(imp)
        if hasattr(model, "rounds"):
            rounds.append(model.rounds)
            curves[f] = getattr(model, "curve", [])
    allparts = parts[0]
    for p in parts[1:]:
        allparts = allparts.unionByName(p)
    allparts = _checkpointed(allparts)
    for c in cached + ([shared] if shared is not None else []):
        c.unpersist()
    oof = allparts.where(F.col("FOLD").isNotNull()).select(KEY, "FOLD", "SCORE")
    test_scores = allparts.where(F.col("FOLD").isNull()).groupBy(KEY).agg(F.avg("SCORE").alias("SCORE"))
    labelled = oof.join(base.where(F.col(LABEL).isNotNull()).select(KEY, LABEL), KEY)
    fold_auc = roc_auc(labelled, "SCORE", LABEL, ["FOLD"])
    pooled = roc_auc(labelled, "SCORE", LABEL).first()["AUC"]
    importance = None
    if imps:
        importance = imps[0]
        for p in imps[1:]:
            importance = importance.unionByName(p)
    return FitResult(oof, test_scores, fold_auc, pooled, importance, rounds, curves)


@dataclass
class HoldoutResult:
    model: object
    holdout_auc: float | None
    test: DataFrame  # SK_ID_CURR, SCORE
    importance: DataFrame | None
    features: list[str]


def holdout_fit(
    matrix: DataFrame,
    learner,
    fraction: float = 0.2,
    seed: int = 42,
    features: Sequence[str] | None = None,
) -> HoldoutResult:
    """Train on a stratified split, stop on the holdout, score unlabelled applicants."""
    spark = matrix.sparkSession
    features = list(features) if features is not None else feature_columns(matrix)
    base = _checkpointed(matrix.select(KEY, LABEL, *features))
    lab = stratified_holdout(base.where(F.col(LABEL).isNotNull()), KEY, LABEL, fraction, seed)
    train, hold = lab.where(~F.col("IN_HOLDOUT")), lab.where(F.col("IN_HOLDOUT"))
    model, prep, _, tr = _fit_fold(learner, train, hold, features, None)
    ho = prep.assemble(hold, [KEY, LABEL])
    auc = roc_auc(model.score(ho), "SCORE", LABEL).first()["AUC"]
    te = prep.assemble(base.where(F.col(LABEL).isNull()), [KEY])
    test = _checkpointed(model.score(te).select(KEY, "SCORE"))
    tr.unpersist()
    imp = _importance_table(spark, prep.features, getattr(model, "importances", None), 0)
    return HoldoutResult(model, auc, test, imp, prep.features)


def refit_all(matrix: DataFrame, learner, features: Sequence[str] | None = None) -> DataFrame:
    """Fit on every labelled row and score the unlabelled ones (SK_ID_CURR, SCORE)."""
    features = list(features) if features is not None else feature_columns(matrix)
    base = _checkpointed(matrix.select(KEY, LABEL, *features))
    train = base.where(F.col(LABEL).isNotNull())
    model, prep, _, tr = _fit_fold(learner, train, None, features, None)
    te = prep.assemble(base.where(F.col(LABEL).isNull()), [KEY])
    out = _checkpointed(model.score(te).select(KEY, "SCORE"))
    tr.unpersist()
    return out
