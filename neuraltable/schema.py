"""Column names, class labels and table schemas."""

# The base measurements of a cell sample and their three summary statistics, in file order.
BASE_MEASUREMENTS = (
    "radius",
    "texture",
    "perimeter",
    "area",
    "smoothness",
    "compactness",
    "concavity",
    "concave_points",
    "symmetry",
    "fractal_dimension",
)
FAMILIES = ("mean", "se", "worst")
FEATURES = tuple(
    f"{base}_{family}" for family in FAMILIES for base in BASE_MEASUREMENTS
)
SAMPLE_COLUMNS = ("id", "diagnosis", *FEATURES)

# Diagnosis codes and their display names, in network output order.
CLASSES = ("B", "M")
CLASS_NAMES = ("Benign", "Malignant")
BENIGN, MALIGNANT = 0, 1

# Metrics logged after each epoch, in the order they appear in a saved history entry.
METRICS = ("train_loss", "train_acc", "val_loss", "val_acc")


def _build_columns_ddl(names: tuple[str, ...], data_type: str) -> str:
    return ", ".join(f"{name} {data_type}" for name in names)


_SPLIT_FILE_SCHEMA = f"row_id bigint, {_build_columns_ddl(SAMPLE_COLUMNS, 'string')}"
_SETTINGS_SCHEMA = (
    "architecture array<int>, learning_rate double, epochs int, optimizer string"
)
_PARAMETER_SCHEMA = "layer int, dst int, src int, weight double"

TABLES = {
    "samples": (
        f"row_id bigint, id bigint, diagnosis string, {_build_columns_ddl(FEATURES, 'double')}, "
        "batch_id bigint, measured_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "sample_lines": "line_id bigint, file_name string, line_text string, received_at timestamp_ntz",
    "train_data": _SPLIT_FILE_SCHEMA,
    "val_data": _SPLIT_FILE_SCHEMA,
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    # The last four columns are optional and are read as null when missing.
    "runs": (
        f"run_id string, sweep string, {_SETTINGS_SCHEMA}, saved_at timestamp_ntz, "
        "best_epoch int, stopped_epoch int, save_id bigint, trained_on string"
    ),
    "run_history": (
        f"run_id string, epoch int, {_build_columns_ddl(METRICS, 'double')}, logged_at timestamp_ntz"
    ),
    "run_pairs": "pair_id bigint, run_1 string, run_2 string",
    "model_files": (
        f"save_id bigint, run_id string, saved_at timestamp_ntz, {_SETTINGS_SCHEMA}, "
        "layers array<struct<w: array<array<double>>, b: array<double>>>, "
        "training_history array<array<double>>"
    ),
    "weights": f"run_id string, {_PARAMETER_SCHEMA}",
    "start_weights": f"shape string, {_PARAMETER_SCHEMA}",
    "scalers": "run_id string, pos int, feature string, mean double, std double",
}
