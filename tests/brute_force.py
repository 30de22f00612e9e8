"""Brute-force reference implementations of the jobs, using explicit one-hot encoding."""

import re

import numpy as np
import pandas as pd

from areacast.columns import PREDICTORS


def build_design_matrix(df: pd.DataFrame, train: pd.DataFrame) -> pd.DataFrame:
    """Standardize predictors with training statistics and one-hot encode the training areas."""
    train_features = train[PREDICTORS].astype(float)
    std = train_features.std().where(train_features.nunique() > 1, np.inf)
    indicators = {
        f"zip_{z}": (df["zip"] == z).astype(float) for z in train["zip"].unique()
    }
    return pd.concat(
        [(df[PREDICTORS] - train_features.mean()) / std, pd.DataFrame(indicators)],
        axis=1,
    )


def fit_least_squares(x, y) -> tuple[np.ndarray, np.ndarray]:
    """Return the intercept and the minimum-norm least-squares coefficients."""
    x, y = np.asarray(x, float), np.asarray(y, float)
    u, s, vt = np.linalg.svd(x - x.mean(axis=0), full_matrices=False)
    nonzero = s > 1e-9
    coefs = (vt[nonzero].T / s[nonzero]) @ u[:, nonzero].T @ (y - y.mean(axis=0))
    return y.mean(axis=0) - x.mean(axis=0) @ coefs, coefs


def least_squares_errors(
    x: pd.DataFrame, y: pd.Series, train_idx, test_idx
) -> np.ndarray:
    x, y = x.to_numpy(float), y.to_numpy(float)
    intercept, coefs = fit_least_squares(x[train_idx], y[train_idx])
    return intercept + x[test_idx] @ coefs - y[test_idx]


def area_intercept_predictions(df: pd.DataFrame, cutoff: int) -> pd.DataFrame:
    """Return the rows of areas seen in training, with fixed-effects predictions in ``est_pred``."""
    train = df[df["year"] <= cutoff]
    df = df[df["zip"].isin(train["zip"])]
    values = build_design_matrix(df, train)[PREDICTORS].assign(
        est=df["est"].astype(float)
    )
    area_means = values.loc[train.index].groupby(train["zip"]).mean().loc[df["zip"]]
    demeaned = values - area_means.to_numpy()
    errors = least_squares_errors(
        demeaned[PREDICTORS], demeaned["est"], df["year"] <= cutoff, slice(None)
    )
    return df.assign(est_pred=df["est"] + errors)


def blocks(n_rows: int) -> list[np.ndarray]:
    """Return boolean masks for five contiguous cross-validation folds, largest first."""
    return [
        np.isin(np.arange(n_rows), fold)
        for fold in np.array_split(np.arange(n_rows), 5)
    ]


def block_r_squared(x: pd.DataFrame, y: pd.Series) -> float:
    scores = []
    for holdout in blocks(len(y)):
        tss = np.square(y[holdout] - y[holdout].mean()).sum()
        scores.append(
            1 - np.square(least_squares_errors(x, y, ~holdout, holdout)).sum() / tss
            if tss
            else 0
        )
    return float(np.mean(scores))


def yearly_cv_rmse(x: pd.DataFrame, train: pd.DataFrame) -> float:
    """Return the mean RMSE of expanding-window cross-validation by year."""
    year = train["year"].to_numpy()
    fold_errors = (
        least_squares_errors(x, train["est"], year < y, year == y)
        for y in np.unique(year)[1:]
    )
    return float(np.mean([root_mean_square(errors) for errors in fold_errors]))


def lasso_paths(
    x: np.ndarray, y: np.ndarray, alphas: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit lasso intercepts and coefficients for each alpha by accelerated proximal gradient."""
    centered = x - x.mean(axis=0)
    gram = centered.T @ centered / len(y)
    xty = centered.T @ y / len(y)
    step_size = 1 / np.linalg.eigvalsh(gram)[-1]
    coefs = lookahead = np.zeros((x.shape[1], len(alphas)))
    momentum_steps = np.ones(len(alphas))
    for _ in range(50_000):
        prox_input = lookahead + step_size * (xty[:, None] - gram @ lookahead)
        new_coefs = np.sign(prox_input) * np.maximum(
            np.abs(prox_input) - step_size * alphas, 0
        )
        if np.abs(new_coefs - lookahead).max() < 1e-12:
            break
        momentum_steps = np.where(
            ((lookahead - new_coefs) * (new_coefs - coefs)).sum(axis=0) > 0,
            1,
            momentum_steps + 1,
        )
        coefs, lookahead = new_coefs, new_coefs + (momentum_steps - 1) / (
            momentum_steps + 2
        ) * (new_coefs - coefs)
    return y.mean() - x.mean(axis=0) @ new_coefs, new_coefs


def arma_covariance(phi: float, theta: float, size: int) -> np.ndarray:
    """Return the ARMA(1, 1) covariance of ``size`` consecutive values, for unit noise variance."""
    lag = np.abs(np.subtract.outer(np.arange(size), np.arange(size)))
    off_diagonal = (1 + phi * theta) * (phi + theta) * phi ** np.maximum(lag - 1, 0)
    return np.where(lag == 0, 1 + 2 * phi * theta + theta**2, off_diagonal) / (
        1 - phi**2
    )


def arma_likelihood(diffs: np.ndarray, phi: float, theta: float) -> tuple[float, float]:
    """Return the maximum-likelihood noise variance and the corresponding log-likelihood."""
    covariance = arma_covariance(phi, theta, len(diffs))
    sigma2 = diffs @ np.linalg.solve(covariance, diffs) / len(diffs)
    return (
        sigma2,
        -(np.linalg.slogdet(2 * np.pi * sigma2 * covariance)[1] + len(diffs)) / 2,
    )


def arma_expectation(
    diffs: np.ndarray, phi: float, theta: float, horizon: int
) -> np.ndarray:
    n_obs = len(diffs)
    covariance = arma_covariance(phi, theta, n_obs + horizon)
    return covariance[n_obs:, :n_obs] @ np.linalg.solve(
        covariance[:n_obs, :n_obs], diffs
    )


def fit_predict_tree(
    x: np.ndarray, y: np.ndarray, weight: np.ndarray, max_depth: int
) -> np.ndarray:
    """Fit a greedy squared-error regression tree and return its in-sample predictions."""

    def weighted_sse(mask: np.ndarray) -> float:
        return weight[mask] @ np.square(
            y[mask] - np.average(y[mask], weights=weight[mask])
        )

    fitted = np.full(len(y), np.average(y, weights=weight))
    splits = [
        column <= threshold for column in x.T for threshold in np.unique(column)[:-1]
    ]
    if max_depth and splits and np.ptp(y):
        left = min(splits, key=lambda mask: weighted_sse(mask) + weighted_sse(~mask))
        for mask in (left, ~left):
            fitted[mask] = fit_predict_tree(
                x[mask], y[mask], weight[mask], max_depth - 1
            )
    return fitted


def parse_fields(line: str) -> list[str | None] | None:
    """Parse a CSV line character by character; return None for a misplaced or unclosed quote."""
    fields, state = [""], "start"
    for character in line:
        if state == "quoted" and character == '"':
            state = "closed"
        elif state != "quoted" and character == ",":
            fields, state = [*fields, ""], "start"
        elif state == "start" and character == '"':
            state = "quoted"
        elif state == "quoted" or (state == "closed" and character == '"'):
            fields[-1], state = fields[-1] + character, "quoted"
        elif state == "closed" or character == '"':
            return None
        else:
            fields[-1], state = fields[-1] + character, "plain"
    return None if state == "quoted" else [field or None for field in fields]


def parse_totals_file(file: dict) -> tuple[int | None, dict[int, dict | None]]:
    """Return the file's year and its records by line number, with None for malformed lines."""
    year_match = re.search(r"([0-9]{2})totals\.txt\Z", file["path"])
    if not year_match:
        return None, {}
    year = 2000 + int(year_match.group(1))
    text = file["content"].decode("latin-1" if year >= 2018 else "utf-8", "replace")
    header, *lines = text.replace("\r\n", "\n").split("\n")
    columns = parse_fields(header) or []

    def parse_record(line: str) -> dict | None:
        fields = parse_fields(line)
        if fields is None or len(fields) != len(columns):
            return None
        record = dict(reversed(list(zip(columns, fields, strict=True))))
        numeric_fields = {
            n: record[n] for n in ("zip", "emp", "qp1", "ap", "est") if record.get(n)
        }
        is_valid = all(
            re.fullmatch("[0-9]{1,15}", digits) for digits in numeric_fields.values()
        )
        if "zip" not in numeric_fields or not is_valid:
            return None
        return record | {name: int(digits) for name, digits in numeric_fields.items()}

    return year, {
        line_no: parse_record(line)
        for line_no, line in enumerate(lines, start=2)
        if line
    }


def receipt(file: dict) -> tuple:
    """Return the file's ID, year, valid and malformed line counts, and total establishments."""
    year, records = parse_totals_file(file)
    est_counts = [record.get("est") or 0 for record in records.values() if record]
    return (
        file["file_id"],
        year,
        len(est_counts),
        len(records) - len(est_counts),
        sum(est_counts),
    )


def root_mean_square(errors) -> float:
    return float(np.sqrt(np.mean(np.square(np.asarray(errors, float)))))
