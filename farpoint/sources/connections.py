"""The schema of a network connection record."""

# The fields of a capture line, in order, with their types: 41 features and the label.
FIELD_TYPES = {
    "duration": "int",
    "protocol_type": "string",
    "service": "string",
    "flag": "string",
    "src_bytes": "bigint",
    "dst_bytes": "bigint",
    "land": "int",
    "wrong_fragment": "int",
    "urgent": "int",
    "hot": "int",
    "num_failed_logins": "int",
    "logged_in": "int",
    "num_compromised": "int",
    "root_shell": "int",
    "su_attempted": "int",
    "num_root": "int",
    "num_file_creations": "int",
    "num_shells": "int",
    "num_access_files": "int",
    "num_outbound_cmds": "int",
    "is_host_login": "int",
    "is_guest_login": "int",
    "count": "int",
    "srv_count": "int",
    "serror_rate": "double",
    "srv_serror_rate": "double",
    "rerror_rate": "double",
    "srv_rerror_rate": "double",
    "same_srv_rate": "double",
    "diff_srv_rate": "double",
    "srv_diff_host_rate": "double",
    "dst_host_count": "int",
    "dst_host_srv_count": "int",
    "dst_host_same_srv_rate": "double",
    "dst_host_diff_srv_rate": "double",
    "dst_host_same_src_port_rate": "double",
    "dst_host_srv_diff_host_rate": "double",
    "dst_host_serror_rate": "double",
    "dst_host_srv_serror_rate": "double",
    "dst_host_rerror_rate": "double",
    "dst_host_srv_rerror_rate": "double",
    "label": "string",
}

LABEL = "label"
BENIGN_LABEL = "benign."

NUMERIC_COLUMNS = tuple(
    name for name, dtype in FIELD_TYPES.items() if dtype != "string"
)
CATEGORICAL_COLUMNS = tuple(
    name for name, dtype in FIELD_TYPES.items() if dtype == "string" and name != LABEL
)
