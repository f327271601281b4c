"""NSL-KDD and UNSW-NB15 record layouts, the label taxonomy and input table schemas."""

from __future__ import annotations

from collections.abc import Collection, Iterable
from dataclasses import dataclass

SEED = 42
DATASET_VERSION = "v1"
FEATURE_SCHEMA_VERSION = "v1"

# The 41 connection features of the NSL-KDD dataset, in file order.
FEATURES = tuple("""
    duration protocol_type service flag src_bytes dst_bytes land wrong_fragment urgent hot
    num_failed_logins logged_in num_compromised root_shell su_attempted num_root num_file_creations
    num_shells num_access_files num_outbound_cmds is_host_login is_guest_login count srv_count
    serror_rate srv_serror_rate rerror_rate srv_rerror_rate same_srv_rate diff_srv_rate
    srv_diff_host_rate dst_host_count dst_host_srv_count dst_host_same_srv_rate dst_host_diff_srv_rate
    dst_host_same_src_port_rate dst_host_srv_diff_host_rate dst_host_serror_rate
    dst_host_srv_serror_rate dst_host_rerror_rate dst_host_srv_rerror_rate
    """.split())
CATEGORICAL = ("protocol_type", "service", "flag")
NUMERIC = tuple(name for name in FEATURES if name not in CATEGORICAL)

# The 45 columns of the UNSW-NB15 training and test files, in file order.
UNSW_FIELDS = tuple("""
    id dur proto service state spkts dpkts sbytes dbytes rate sttl dttl sload dload sloss dloss sinpkt
    dinpkt sjit djit swin stcpb dtcpb dwin tcprtt synack ackdat smean dmean trans_depth
    response_body_len ct_srv_src ct_state_ttl ct_dst_ltm ct_src_dport_ltm ct_dst_sport_ltm
    ct_dst_src_ltm is_ftp_login ct_ftp_cmd ct_flw_http_mthd ct_src_ltm ct_srv_dst is_sm_ips_ports
    attack_cat label
    """.split())

# The NSL-KDD labels of each traffic family. A family's code is its index in this mapping.
FAMILY_LABELS = {
    "Normal": "normal",
    "DoS": "back land neptune pod smurf teardrop apache2 udpstorm processtable worm mailbomb",
    "Probe": "ipsweep nmap portsweep satan mscan saint",
    "R2L": "ftp_write guess_passwd imap multihop phf spy warezclient warezmaster sendmail named "
    "snmpgetattack snmpguess xlock xsnoop httptunnel",
    "U2R": "buffer_overflow loadmodule perl rootkit ps sqlattack xterm",
}
FAMILIES = tuple(FAMILY_LABELS)


@dataclass(frozen=True)
class Layout:
    """The CSV record layout of a flow dataset."""

    dataset_id: str
    fields: tuple[str, ...]
    numeric: tuple[str, ...]
    categorical: tuple[str, ...]
    not_features: tuple[str, ...]
    has_header: bool
    normal_label: str
    catalog_columns: tuple[str, ...]

    @property
    def header(self) -> str:
        return ",".join(self.fields)

    @property
    def numeric_features(self) -> tuple[str, ...]:
        return tuple(name for name in self.numeric if name not in self.not_features)

    @property
    def sql_name(self) -> str:
        return self.dataset_id.replace("-", "_")


NSL = Layout(
    dataset_id="nsl-kdd",
    fields=(*FEATURES, "label", "difficulty"),
    numeric=NUMERIC,
    categorical=CATEGORICAL,
    not_features=("label", "difficulty"),
    has_header=False,
    normal_label="normal",
    catalog_columns=tuple(
        "flow_id label binary_label attack_family protocol_type service flag duration src_bytes "
        "dst_bytes dataset_id dataset_version".split()
    ),
)
UNSW = Layout(
    dataset_id="unsw-nb15",
    fields=UNSW_FIELDS,
    numeric=tuple(
        name
        for name in UNSW_FIELDS
        if name not in ("proto", "service", "state", "attack_cat", "label")
    ),
    categorical=("proto", "service", "state"),
    not_features=("id", "attack_cat", "label"),
    has_header=True,
    normal_label="0",
    catalog_columns=tuple(
        "flow_id id dur proto service state sbytes dbytes attack_cat label binary_label attack_family "
        "dataset_id dataset_version".split()
    ),
)
LAYOUTS = (NSL, UNSW)

FEATURES_DDL = ", ".join(
    f"`{name}` {'string' if name in CATEGORICAL else 'double'}" for name in FEATURES
)

TABLES = {
    "attack_families": "label string, family string, family_code int",
    "landing_files": "file_id bigint, dataset_id string, split string, file_name string, "
    "declared_rows bigint, landed_at timestamp_ntz",
    "raw_lines": "file_id bigint, line_no bigint, line_text string",
    "labelled_flows": f"row_id bigint, split string, {FEATURES_DDL}, label string, difficulty int",
    "live_flows": "record_id bigint, flow_id bigint, host_id bigint, event_time timestamp_ntz, "
    f"ingest_time timestamp_ntz, {FEATURES_DDL}",
    "replay_messages": "message_id bigint, arrived_at timestamp_ntz, body string",
    "holdout_scores": "case_id bigint, model string, true_class int, predicted_class int, "
    "p_attack double, recon_error double",
    "prediction_log": "prediction_id bigint, request_id bigint, flow_id bigint, model string, "
    "model_version int, scored_at timestamp_ntz, prediction int, p_attack double",
    "verdicts": "verdict_id bigint, flow_id bigint, labelled_at timestamp_ntz, label string",
    "metric_points": "dataset_id string, metric string, measured_at timestamp_ntz, "
    "received_at timestamp_ntz, metric_value double",
    "report_files": "report_id bigint, folder string, file_name string, body string",
    "run_log": "entry_id bigint, run_id bigint, logged_at timestamp_ntz, model string, status string, "
    "params array<struct<name: string, setting: string>>, train_rows bigint, "
    "metrics struct<accuracy: double, f1: double, fpr: double, training_seconds: double>, "
    "artifact_uri string",
    "approvals": "approval_id bigint, model string, model_version int, decided_at timestamp_ntz, decision string",
}


def require_columns(
    columns: Collection[str], required: Iterable[str], source_name: str
) -> None:
    if missing := [name for name in required if name not in columns]:
        raise ValueError(f"{source_name} lacks the columns {', '.join(missing)}")
