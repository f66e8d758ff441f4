"""Thresholds that map metrics to status and severity labels for on-call engineers."""

from pyspark.sql import Column
from pyspark.sql.functions import when

# Burn rates, as a percentage of the target, above which a service is high risk or critical.
HIGH_BURN_THRESHOLD = 2
CRITICAL_BURN_THRESHOLD = 5


def burn_band(burn_rate: Column) -> Column:
    """Classify a burn rate expressed as a percentage of the target."""
    return (
        when(burn_rate < 1, "healthy")
        .when(burn_rate <= HIGH_BURN_THRESHOLD, "warning")
        .when(burn_rate <= CRITICAL_BURN_THRESHOLD, "high_risk")
        .when(burn_rate <= 100, "critical")
        .otherwise("extreme")
    )


def burn_severity(burn_multiple: Column) -> Column:
    """Classify a burn rate expressed as a multiple of the allowed error rate."""
    return (
        when(burn_multiple < 1, "healthy")
        .when(burn_multiple < 2, "warning")
        .when(burn_multiple < 10, "critical")
        .otherwise("emergency")
    )


def alert_level(burn_rate: Column) -> Column:
    """Classify an alert; without a high burn rate, it was triggered by the error budget alone."""
    return (
        when(burn_rate > CRITICAL_BURN_THRESHOLD, "critical")
        .when(burn_rate > HIGH_BURN_THRESHOLD, "high_risk")
        .otherwise("budget_only")
    )


def budget_band(remaining_percent: Column) -> Column:
    """Classify the percentage of error budget remaining."""
    return (
        when(remaining_percent > 50, "healthy")
        .when(remaining_percent >= 20, "warning")
        .when(remaining_percent >= 10, "high_risk")
        .when(remaining_percent > 0, "critical")
        .otherwise("exhausted")
    )


def health_grade(score: Column) -> Column:
    """Map a health score from 0 to 100 to a grade."""
    return (
        when(score >= 90, "excellent")
        .when(score >= 70, "good")
        .when(score >= 50, "fair")
        .when(score >= 30, "poor")
        .otherwise("critical")
    )


def degradation_severity(change_percent: Column) -> Column:
    """Classify a degrading service by its largest percentage increase."""
    return (
        when(change_percent > 100, "critical")
        .when(change_percent > 50, "warning")
        .otherwise("minor")
    )


def risk_level(score: Column) -> Column:
    """Classify a risk score."""
    return (
        when(score >= 70, "critical")
        .when(score >= 50, "high")
        .when(score >= 30, "medium")
        .otherwise("low")
    )
