"""Forecast daily ticket counts per county from calendar features."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbstone.reports.holidays import join_holidays

_FORECAST_SCHEMA = "county string, issue_date date, is_holiday boolean, n long, forecast double, train_rmse double, test_rmse double"


def forecast_year(daily_counts: DataFrame, calendar: DataFrame, year: int) -> DataFrame:
    """Return a ``forecast`` for each day of ``year`` in a gap-free series (``county``, ``issue_date``, ``n``).

    For each county, fit a least-squares model on the earlier days with additive weekday, month and holiday
    effects. The holiday effect is 0 if it is not identifiable from the training data. RMSE is reported per
    county for the training and forecast periods. Each county has one row per day, regardless of ticket volume.
    """

    def forecast_county(county_pdf: pd.DataFrame) -> pd.DataFrame:
        actual = county_pdf["n"].to_numpy(float)
        is_train = county_pdf["is_past"].to_numpy()
        seasonal_dummies = np.hstack(
            [
                np.eye(7)[county_pdf["weekday"]],
                np.eye(12)[county_pdf["month"] - 1][:, 1:],
            ]
        )
        design_matrix = np.column_stack([seasonal_dummies, county_pdf["is_holiday"]])
        if np.linalg.matrix_rank(design_matrix[is_train]) == np.linalg.matrix_rank(
            seasonal_dummies[is_train]
        ):
            design_matrix = seasonal_dummies
        predicted = (
            design_matrix
            @ np.linalg.lstsq(design_matrix[is_train], actual[is_train])[0]
        )
        train_rmse, test_rmse = (
            np.sqrt(np.mean((actual - predicted)[mask] ** 2))
            for mask in (is_train, ~is_train)
        )
        observed_pdf = county_pdf[["county", "issue_date", "is_holiday", "n"]]
        return observed_pdf.assign(
            forecast=predicted, train_rmse=train_rmse, test_rmse=test_rmse
        )[~is_train]

    issue_date = F.col("issue_date")
    features_df = join_holidays(
        daily_counts.where(F.year(issue_date) <= year), calendar, "left"
    ).select(
        "county",
        issue_date,
        F.isnotnull("public_holiday").alias("is_holiday"),
        "n",
        F.weekday(issue_date).alias("weekday"),
        F.month(issue_date).alias("month"),
        (F.year(issue_date) < year).alias("is_past"),
    )
    return features_df.groupBy("county").applyInPandas(
        forecast_county, _FORECAST_SCHEMA
    )
