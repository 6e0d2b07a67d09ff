"""Models for risk scoring, imputation, clustering, forecasting and effect estimation."""
