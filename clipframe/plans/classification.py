"""Train a classifier on the clips' own audio, publish how good it is, and classify requests with it."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipframe.functions.labels import normalize_label
from clipframe.operators import classifier as clf
from clipframe.operators import selection
from clipframe.operators.clips import keep_available, labelled_clips
from clipframe.operators.frames import pooled_embeddings
from clipframe.operators.metrics import accuracy_by_group, roc_auc
from clipframe.operators.model import save_ml_model, with_prediction
from clipframe.operators.splits import fair_split
from clipframe.operators.vocabulary import fit_vocabulary
from clipframe.plans.evaluation import write_reports
from clipframe.plans.splits import fair_split_available
from clipframe.session import save, scratch_path
from clipframe.sources.manifest import write_and_read
from clipframe.sources.tables import read_table


def train_and_report(spark: SparkSession, tables_dir: str, out: str, rounds: int = 5) -> tuple[DataFrame, int]:
    """Clean labels, split per language over fetched clips, train, and store under ``out`` the features of
    all fetched clips, the model, and the held-out clips' predictions (CSV), metrics and curves.

    Returns the evaluation summary (one row) and the best round."""
    features = clf.clip_features(read_table(spark, tables_dir, "media"), read_table(spark, tables_dir, "encoder_frames"))
    features = write_and_read(spark, features, f"{out}/features")
    clips = labelled_clips(read_table(spark, tables_dir, "manifest")).join(features.select("audio_url", "path"), "audio_url")
    examples = fair_split(clips).select("audio_url", "path", "language", "label", "split") \
        .join(features.drop("path"), "audio_url")
    examples = write_and_read(spark, examples, f"{out}/examples")
    held_out, best = clf.fit_classifier(spark, examples, out, rounds)
    scored = held_out.select(F.lit(1).cast("bigint").alias("run_id"), F.col("path").alias("audio_path"), "language",
                             "label", F.col("probability").alias("confidence_score"))
    return write_reports(spark, scored, f"{out}/held_out"), best


def prepare_and_train(spark: SparkSession, tables_dir: str, rounds: int = 5, out_dir: str | None = None) -> DataFrame:
    """The whole run from manifest and fetched audio to a stored model and its reports. Returns the
    run's evaluation summary (one row) with the round chosen."""
    summary, best = train_and_report(spark, tables_dir, out_dir or scratch_path(spark, "run"), rounds)
    return summary.withColumn("best_round", F.lit(best))


def classify_requests(requests: DataFrame, features: DataFrame, model: clf.Classifier) -> DataFrame:
    """One row per request with ``scored``, and where true the probability of a native speaker, the
    predicted class and its confidence. Requests whose clip lacks decodable audio or encoder frames, or
    whose language the model never saw, are not scored."""
    judged = clf.native_probabilities(
        requests.select("request_id", "audio_url", "language").join(features.drop("path"), "audio_url"), model)
    all_rows = requests.select("request_id").join(judged.select("request_id", "probability"), "request_id", "left")
    return with_prediction(all_rows.withColumn("scored", F.col("probability").isNotNull())) \
        .select("request_id", "scored", "probability", "predicted_label", "confidence")


def classify_with_stored_model(spark: SparkSession, tables_dir: str, model_dir: str) -> DataFrame:
    """Classify the requested clips with a model that an earlier run stored. Only their audio is read into
    features."""
    model = clf.load_classifier(spark, model_dir)
    requests = read_table(spark, tables_dir, "clip_requests")
    links = requests.select("audio_url").distinct()
    features = clf.clip_features(read_table(spark, tables_dir, "media").join(links, "audio_url", "left_semi"),
                                 read_table(spark, tables_dir, "encoder_frames").join(links, "audio_url", "left_semi"),
                                 model.settings)
    return classify_requests(requests, features, model)


def classify_with_trained_model(spark: SparkSession, tables_dir: str, rounds: int = 5,
                                out_dir: str | None = None) -> DataFrame:
    """Train on the labelled clips, store model and reports, then load the model as any other process
    would and classify the requested clips."""
    out = out_dir or scratch_path(spark, "classifier")
    train_and_report(spark, tables_dir, out, rounds)
    return classify_requests(read_table(spark, tables_dir, "clip_requests"), spark.read.parquet(f"{out}/features"),
                             clf.load_classifier(spark, f"{out}/model"))


def cross_validate_languages(spark: SparkSession, tables_dir: str, folds: int = 5, out_dir: str | None = None) -> DataFrame:
    """Score every labelled clip by a model that never heard its language, to see whether accent was learned.

    Spellings of a language that differ in case or surrounding white space are one language; whole
    languages go to folds in turn. The accuracy of each left-out language is written to ``accuracy``."""
    out = out_dir or scratch_path(spark, "languages")
    clips = keep_available(labelled_clips(read_table(spark, tables_dir, "manifest")), read_table(spark, tables_dir, "media"))
    sounds = pooled_embeddings(read_table(spark, tables_dir, "encoder_frames")).where("embedding IS NOT NULL")
    clips = clips.withColumn("language", normalize_label("language")).where("language IS NOT NULL").join(sounds, "audio_url")
    clips = write_and_read(spark, clips.select("audio_url", "language", "label", "embedding"), f"{out}/clips")
    numbered = clips.join(fit_vocabulary(clips), "language").withColumn("fold", F.col("lang_id") % folds)
    scored = clf.score_left_out_folds(write_and_read(
        spark, numbered.select("audio_url", "language", "fold", "label", "embedding"), f"{out}/folds"))
    scored = write_and_read(spark, scored.drop("embedding"), f"{out}/scored")
    usable = scored.where("probability IS NOT NULL").withColumnRenamed("probability", "confidence_score")
    save(accuracy_by_group(usable, ["language"]).write, f"{out}/accuracy")
    return scored


def compare_feature_blocks(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """What speech embedding, cepstra and language are worth to the classifier: every test clip's probability
    of a native speaker by each of them alone and by all. Accuracy and AUC of the four are written to
    ``quality``."""
    out = out_dir or scratch_path(spark, "feature-blocks")
    features = clf.clip_features(read_table(spark, tables_dir, "media"), read_table(spark, tables_dir, "encoder_frames"))
    features = write_and_read(spark, features.drop("path"), f"{out}/features")
    clips = fair_split_available(spark, tables_dir).where("language IS NOT NULL").join(features.where(clf.USABLE), "audio_url") \
        .select("audio_url", "language", "label", "split", "embedding", "mfcc")
    scored = selection.score_blocks(write_and_read(spark, clips, f"{out}/clips"))
    scored = write_and_read(spark, scored.select("audio_url", "language", "label", *selection.BLOCKS), f"{out}/scored")
    each = F.inline(F.array(*[F.struct(F.lit(b).alias("block"), F.col(b).alias("confidence_score")) for b in selection.BLOCKS]))
    long = scored.select("label", each).where("confidence_score IS NOT NULL")
    save(accuracy_by_group(long, ["block"]).join(roc_auc(long, ["block"]), "block").write, f"{out}/quality")
    return scored


def tune_classifier(spark: SparkSession, tables_dir: str, hidden: tuple[int, ...] = (64, 256), rounds: tuple[int, ...] = (5, 10),
                    folds: int = 5, out_dir: str | None = None) -> DataFrame:
    """Choose hidden units and rounds by cross-validation inside the training clips, train the winner on all of
    them, store it as ``model``, and count its errors on the test clips, which no other step looks at."""
    out = out_dir or scratch_path(spark, "tuning")
    sounds = pooled_embeddings(read_table(spark, tables_dir, "encoder_frames")).where("embedding IS NOT NULL")
    clips = fair_split_available(spark, tables_dir).join(sounds, "audio_url").select("audio_url", "label", "split", "embedding")
    clips = write_and_read(spark, clips, f"{out}/clips") \
        .withColumn("vector", array_to_vector(F.col("embedding").cast("array<double>"))).drop("embedding")
    train, test = (clips.where(F.col("split") == s) for s in ("train", "test"))
    train = write_and_read(spark, selection.deal_folds(train, folds), f"{out}/folds")
    n_train, n_test = train.count(), test.count()
    rows = []
    if n_train:
        wrong = selection.cross_validate_settings(train, [(h, r) for h in hidden for r in rounds])
        best = min(wrong, key=lambda s: (wrong[s], s))
        model = selection.fit_networks(train, best[0], [best[1]])[best[1]]
        save_ml_model(model, f"{out}/model")
        test_wrong = selection.wrongly_classed(model, test).first()["wrong"]
        rows = [(*s, n_train, n, s == best, n_test, test_wrong if s == best else None) for s, n in sorted(wrong.items())]
    return spark.createDataFrame(rows, "hidden int, rounds int, n_train long, cv_wrong long, chosen boolean, n_test long, test_wrong long")
