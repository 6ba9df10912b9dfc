"""Fitted models and forecasts. Training and scoring both run on Spark.

Every predictive ``run_<name>`` is a backtest: it trains on data available before a cutoff date and
returns predictions for the following period alongside the actual outcomes.
"""
