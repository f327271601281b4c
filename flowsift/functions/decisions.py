"""Decision thresholds and status expressions for drift, alerting and model release."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import greatest, least, lit, when

from flowsift.functions.values import clip, finite_or_null, is_finite

# A feature's population stability index (PSI) must exceed these to be a warning or critical.
PSI_WARNING, PSI_CRITICAL = 0.10, 0.25
# The share of drifted features must exceed these for the whole window to be a warning or critical.
SHARE_WARNING, SHARE_CRITICAL = 0.3, 0.5
# Maximum change in predicted attack rate and maximum drop in accuracy tolerated before reporting.
ATTACK_RATE_TOLERANCE = 0.10
ACCURACY_TOLERANCE = 0.02
# Minimum risk score (0 to 100) at which a flow raises an alert.
ALERT_RISK_THRESHOLD = 75
# Minimum test F1 required to submit a model for approval.
MIN_RELEASE_F1 = 0.70

APPROVED, REJECTED = "Approved", "Rejected"
MAX_PSI = "MaxPSI"
PENDING = "PendingManualApproval"
NOT_REGISTERED = "NotRegistered"


def _classify_severity(value: Column, warning: float, critical: float) -> Column:
    return (
        when(value > critical, "CRITICAL")
        .when(value > warning, "WARNING")
        .otherwise("STABLE")
    )


def feature_status(psi: Column) -> Column:
    return _classify_severity(psi, PSI_WARNING, PSI_CRITICAL)


def window_status(drift_share: Column) -> Column:
    return _classify_severity(drift_share, SHARE_WARNING, SHARE_CRITICAL)


def alarm_state(max_psi: Column) -> Column:
    """Return 'ALARM' above the critical PSI, otherwise 'OK', including for periods with no data."""
    return when(max_psi > PSI_CRITICAL, "ALARM").otherwise("OK")


def risk_score(p_attack: Column) -> Column:
    """Scale the attack probability to a risk score from 0 to 100. Non-finite values become null."""
    return clip(100 * finite_or_null(p_attack), 0.0, 100.0)


def access_decision(risk: Column) -> Column:
    """Map a risk score to 'alert' or 'allow'. Null maps to 'unscored', so an unscored flow is never allowed."""
    return (
        when(risk >= ALERT_RISK_THRESHOLD, "alert")
        .when(risk.isNotNull(), "allow")
        .otherwise("unscored")
    )


def passes_gate(f1: Column) -> Column:
    return is_finite(f1) & (f1 >= MIN_RELEASE_F1)


def gate_status(f1: Column) -> Column:
    return when(passes_gate(f1), PENDING).otherwise(NOT_REGISTERED)


def anomaly_score(error: Column, threshold: Column) -> Column:
    """Scale a reconstruction error to a score in [0, 1], mapping the threshold to 0.5."""
    return least(error / (2 * threshold + 1e-9), lit(1.0))


def confidence(p_attack: Column) -> Column:
    """Return the probability of the more likely class."""
    return greatest(p_attack, 1 - p_attack)
