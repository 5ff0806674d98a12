"""Tests for model quality on held-out postings and robustness to edge-case input."""

from collections import Counter
from datetime import date
from random import Random
from statistics import mean, median

import numpy as np
import pytest

from hirelake.models import queries
from hirelake.models.families import cluster_job_families
from hirelake.models.features import FIT_SETTINGS
from hirelake.models.level import infer_unknown_level
from hirelake.models.pay_premium import estimate_pay_premium
from hirelake.models.queries import TRAINING_CUTOFF
from hirelake.models.salary import predict_missing_salary, salary_inputs
from hirelake.models.tag import suggest_industry_tag
from hirelake.sources.tables import FeedTables
from tests.support import posting, postings, collect_sorted

LEVELS = {"intern", "junior", "senior", "director", "manager", "lead"}
PREDICTORS = [predict_missing_salary, infer_unknown_level, suggest_industry_tag]


def is_before_cutoff(row: dict) -> bool:
    return (row["date_posted"] or date.max) < TRAINING_CUTOFF


def has_usable_pay(row: dict) -> bool:
    return 10_000 <= (row["average_salary"] or 0) <= 1_000_000


def tags_of(row: dict) -> set[str]:
    return {tag.strip(" ") for tag in (row["job_industry"] or "").split(",")} - {""}


class ModelRun:
    """A model's predictions and quality metrics, with the expected training/holdout split."""

    def __init__(self, postings_df, predictor, is_labelled, folder):
        self.rows = postings_df.toArrow().to_pylist()
        self.training = [
            row for row in self.rows if is_labelled(row) and is_before_cutoff(row)
        ]
        self.held_out = [
            row for row in self.rows if is_labelled(row) and not is_before_cutoff(row)
        ]
        preds = predictor(postings_df, TRAINING_CUTOFF, str(folder)).collect()
        self.answers = {pred.id: pred for pred in preds}
        self.quality = postings_df.sparkSession.read.parquet(
            f"{folder}/quality"
        ).first()
        assert len(self.answers) == len(preds)
        assert {pred.id for pred in preds if pred.held_out} == {
            row["id"] for row in self.held_out
        }

    def score(self, metric) -> float:
        return mean(metric(row, self.answers[row["id"]]) for row in self.held_out)


@pytest.fixture(scope="module")
def sample(spark, data_root):
    return FeedTables(spark, str(data_root / "sf0.01")).postings()


def test_salary_model_beats_median_baseline(sample, tmp_path):
    run = ModelRun(sample, predict_missing_salary, has_usable_pay, tmp_path)
    median_salary = median(row["average_salary"] for row in run.training)
    mae = run.score(
        lambda row, pred: abs(pred.predicted_salary - row["average_salary"])
    )
    baseline = run.score(lambda row, _: abs(median_salary - row["average_salary"]))
    assert mae <= 0.7 * baseline
    assert (run.quality.model, run.quality.baseline) == pytest.approx(
        (mae, baseline), 1e-3
    )
    assert len(run.answers) == len(run.rows) - len(run.training)


def test_level_model_beats_majority_class_baseline(sample, tmp_path):
    run = ModelRun(
        sample, infer_unknown_level, lambda row: row["level"] in LEVELS, tmp_path
    )
    [(majority_level, _)] = Counter(row["level"] for row in run.training).most_common(1)
    accuracy = run.score(lambda row, pred: pred.predicted_level == row["level"])
    baseline = run.score(lambda row, _: majority_level == row["level"])
    assert accuracy >= baseline + 0.1
    assert (run.quality.model, run.quality.baseline) == pytest.approx(
        (accuracy, baseline)
    )
    unknown_rows = [row for row in run.rows if row["level"] == "unknown"]
    assert len(run.answers) == len(run.held_out) + len(unknown_rows)


def test_tag_model_beats_most_frequent_tag_baseline(sample, tmp_path):
    run = ModelRun(sample, suggest_industry_tag, tags_of, tmp_path)
    [(top_tag, _)] = Counter(
        tag for row in run.training for tag in tags_of(row)
    ).most_common(1)
    hit_rate = run.score(lambda row, pred: pred.suggested_tag in tags_of(row))
    baseline = run.score(lambda row, _: top_tag in tags_of(row))
    assert hit_rate >= 2 * baseline
    assert (run.quality.model, run.quality.baseline) == pytest.approx(
        (hit_rate, baseline)
    )
    assert len(run.answers) == len(run.rows) - len(run.training)


def test_edge_case_postings_get_plausible_salaries(awkward, tmp_path):
    run = ModelRun(awkward.postings(), predict_missing_salary, has_usable_pay, tmp_path)
    assert all(
        10_000 <= pred.predicted_salary <= 1_000_000 for pred in run.answers.values()
    )


def test_edge_case_postings_get_levels_seen_in_training(awkward, tmp_path):
    postings_df = awkward.postings()
    run = ModelRun(
        postings_df, infer_unknown_level, lambda row: row["level"] in LEVELS, tmp_path
    )
    training_levels = {row["level"] for row in run.training}
    for pred in run.answers.values():
        assert pred.predicted_level in training_levels and 0 <= pred.confidence <= 1


def test_identical_titles_get_same_tag_from_training_set(
    as_if_large, awkward, tmp_path
):
    run = ModelRun(awkward.postings(), suggest_industry_tag, tags_of, tmp_path)
    scored_rows = [row for row in run.rows if row["id"] in run.answers]
    pairs = {
        (row["job_title"], run.answers[row["id"]].suggested_tag) for row in scored_rows
    }
    assert len(pairs) == len(dict(pairs))
    assert set(dict(pairs).values()) <= set().union(*map(tags_of, run.training))


@pytest.mark.parametrize(
    ("predictor", "expected"),
    [*zip(PREDICTORS, [pytest.approx(5e4), "lead", "sql"], strict=True)],
)
def test_predicts_from_single_training_row(spark, tmp_path, predictor, expected):
    labels = {"average_salary": 5e4, "level": "lead", "job_industry": "sql"}
    df = postings(
        spark, posting("a", date_posted=date(2024, 1, 1), **labels), posting("b")
    )
    [pred] = predictor(df, TRAINING_CUTOFF, str(tmp_path)).collect()
    assert pred[:3] == ("b", False, expected)


@pytest.mark.parametrize("predictor", PREDICTORS)
def test_prediction_is_null_without_training_rows(spark, tmp_path, predictor):
    [pred] = predictor(
        postings(spark, posting("a")), TRAINING_CUTOFF, str(tmp_path)
    ).collect()
    assert pred[:3] == ("a", False, None)


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_pay_premiums_match_dense_ridge_regression(
    spark, data_root, awkward_folder, tables
):
    folder = awkward_folder if tables == "awkward" else str(data_root / "sf0.001")
    postings_df = FeedTables(spark, folder).postings()
    non_null_rows = (
        postings_df.dropna(subset=["company", "job_title"]).toArrow().to_pylist()
    )
    rows = list(filter(has_usable_pay, non_null_rows))
    companies, titles = (
        sorted({row[name] for row in rows}) for name in ("company", "job_title")
    )
    design = np.zeros((len(rows), len(companies) + len(titles)))
    for x, row in zip(design, rows, strict=True):
        x[
            [
                companies.index(row["company"]),
                len(companies) + titles.index(row["job_title"]),
            ]
        ] = 1
    penalties = np.diag([5.0] * len(companies) + [0.0] * len(titles))
    log_pay = np.log([row["average_salary"] for row in rows])
    effects = np.linalg.solve(design.T @ design + penalties, design.T @ log_pay)

    actual = collect_sorted(queries.company_pay_premium(spark, folder))
    names, job_counts, premiums = zip(*actual, strict=True)
    assert list(names) == companies
    assert list(job_counts) == design.sum(axis=0)[: len(companies)].tolist()
    assert premiums == pytest.approx(np.exp(effects[: len(companies)]), rel=1e-9)


def test_company_without_shared_titles_has_no_premium(spark):
    rows = [
        posting(str(pay), company=company, job_title=company, average_salary=pay)
        for company, pay in [
            ("A", 20_000.1),
            ("A", 31_000.7),
            ("A", 77_777.7),
            ("B", 900_000),
        ]
    ]
    premiums = collect_sorted(estimate_pay_premium(postings(spark, *rows)))
    assert premiums == [("A", 3, pytest.approx(1)), ("B", 1, pytest.approx(1))]


def test_families_span_seniority_languages_and_tag_vocabularies(spark):
    occupations = {
        "data": (["data analyst", "аналитик данных"], ["sql, etl", "analytics"]),
        "design": (["illustrator", "diseñador gráfico"], ["ui, sketching", "creative"]),
        "care": (["nurse", "pflegekraft"], ["clinic, shifts", "health"]),
    }
    rng, rows = Random(1), [posting("nothing:0")]
    for occupation, (titles, vocabularies) in occupations.items():
        for i in range(200):
            title = rng.choice(["", "senior ", "head of "]) + rng.choice(titles)
            tags = rng.choice([None, *vocabularies, *vocabularies])
            rows.append(
                posting(f"{occupation}:{i}", job_title=title, job_industry=tags)
            )
    families = collect_sorted(
        cluster_job_families(postings(spark, *rows)), "id", "family_id"
    )
    assignments = {
        (posting_id.partition(":")[0], family) for posting_id, family in families
    }
    assert len(families) == len(rows)
    assert len(assignments) == len({family for _, family in assignments}) == 4
    assert ("nothing", 0) in assignments


def test_finds_small_family_among_hundreds_of_more_frequent_tags(spark):
    rows = [
        posting(f"{title}:{i}", job_title=title, job_industry=f"{title} {i % n_tags}")
        for title, n_tags, count in [
            ("coder", 150, 9000),
            ("seller", 150, 9000),
            ("nurse", 2, 40),
        ]
        for i in range(count)
    ]
    families = collect_sorted(
        cluster_job_families(postings(spark, *rows)), "id", "family_name"
    )
    assignments = {
        (posting_id.partition(":")[0], name) for posting_id, name in families
    }
    assert len(assignments) == 3 and all(
        name.startswith(title) for title, name in assignments
    )


def test_rare_token_affects_prediction_in_large_vocabulary(spark, tmp_path):
    def tagged_posting(posting_id: str, tags: str, **columns) -> dict:
        return posting(
            posting_id, job_industry=tags, date_posted=date(2024, 1, 1), **columns
        )

    def common_tags(start: int, count: int) -> str:
        return ", ".join(f"tag{(start + n) % 1500}" for n in range(count))

    low = dict(average_salary=5e4, level="junior")
    high = dict(average_salary=3e5, level="director")
    postings_df = postings(
        spark,
        *(tagged_posting(f"c{n}", common_tags(5 * n, 5), **low) for n in range(2400)),
        *(
            tagged_posting(f"r{n}", f"{common_tags(5 * n, 4)}, surgery", **high)
            for n in range(7)
        ),
        tagged_posting("rare", f"{common_tags(100, 4)}, surgery"),
        tagged_posting("usual", common_tags(100, 5)),
    )
    same_level_df = postings_df.replace(["junior", "director"], "unknown", "level")
    salaries_df = predict_missing_salary(
        same_level_df, TRAINING_CUTOFF, str(tmp_path / "salary")
    )
    (_, rare), (_, usual) = collect_sorted(salaries_df, "id", "predicted_salary")
    assert rare > 2 * usual
    same_salary_df = postings_df.replace(3e5, 5e4, "average_salary")
    levels_df = infer_unknown_level(
        same_salary_df, TRAINING_CUTOFF, str(tmp_path / "level")
    )
    (_, rare), (_, usual) = collect_sorted(levels_df, "id", "confidence")
    assert 1 - rare > 5 * (1 - usual)


def test_non_convergence_is_logged(awkward, tmp_path, monkeypatch, caplog):
    monkeypatch.setitem(FIT_SETTINGS, "maxIter", 1)
    infer_unknown_level(awkward.postings(), TRAINING_CUTOFF, str(tmp_path))
    assert "has not converged" in caplog.text


def test_only_placeholder_date_is_treated_as_missing(spark):
    days = [None, date(1970, 1, 1), date(2010, 1, 1), date(2015, 1, 1)]
    postings_df = postings(
        spark, *(posting(str(n), date_posted=day) for n, day in enumerate(days))
    )
    feature_rows = collect_sorted(
        salary_inputs(postings_df, TRAINING_CUTOFF), "id", "tokens"
    )
    undated, placeholder, oldest, old = (set(tokens) for _, tokens in feature_rows)
    assert undated == placeholder < old < oldest


def test_edge_case_postings_with_same_title_and_tags_get_same_family(spark, awkward):
    families_df = queries.cluster_job_families(spark, awkward.folder).join(
        awkward.postings(), "id"
    )
    rows = collect_sorted(families_df, "job_title", "job_industry", "family_name")
    assert len(rows) == awkward.postings().count() and all(row[2] for row in rows)
    assert len(set(rows)) == len({row[:2] for row in rows})
