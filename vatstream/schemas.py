"""Field names and Spark schemas of the two telemetry streams and their result tables.

A process reading arrives as a flat JSON object whose keys are instrument labels.
The stored result table uses SQL-safe names for the same fields. A Raman spectrum
arrives as a flat JSON object with 2,200 intensity keys named by channel number.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 40 JSON keys of a process reading, in message order, each paired with its
# stored column name. Keys are matched exactly: spelling, case and the leading
# space of " 1-Raman spec recorded" are part of the key.
PROCESS_FIELDS: list[tuple[str, str]] = [
    ("Cust", "Cust"),
    ("Project_ID", "Project_ID"),
    ("BatchID", "BatchID"),
    ("Time stream", "Time_stream"),
    ("Scan", "Scan"),
    ("Aeration rate(Fg:L/h)", "Aeration_rate"),
    ("Agitator RPM(RPM:RPM)", "Agitator_RPM"),
    ("Sugar feed rate(Fs:L/h)", "Sugar_feed_rate"),
    ("Acid flow rate(Fa:L/h)", "Acid_flow_rate"),
    ("Base flow rate(Fb:L/h)", "Base_flow_rate"),
    ("Heating/cooling water flow rate(Fc:L/h)", "Heating_cooling_water_flow_rate"),
    ("Heating water flow rate(Fh:L/h)", "Heating_water_flow_rate"),
    ("Water for injection/dilution(Fw:L/h)", "Water_for_injection_dilution"),
    ("Air head pressure(pressure:bar)", "Air_head_pressure"),
    ("Dumped broth flow(Fremoved:L/h)", "Dumped_broth_flow"),
    ("Substrate concentration(S:g/L)", "Substrate_concentration"),
    ("Dissolved oxygen concentration(DO2:mg/L)", "Dissolved_oxygen_concentration"),
    ("Vessel Volume(V:L)", "Vessel_Volume"),
    ("Vessel Weight(Wt:Kg)", "Vessel_Weight"),
    ("pH(pH:pH)", "pH"),
    ("Temperature(T:K)", "Temperature"),
    ("Generated heat(Q:kJ)", "Generated_heat"),
    ("carbon dioxide percent in off-gas(CO2outgas:%)", "CO2_outgas"),
    ("PAA flow(Fpaa:PAA flow (L/h))", "PAA_flow"),
    ("PAA concentration offline(PAA_offline:PAA (g L^{-1}))", "PAA_concentration_offline"),
    ("Oil flow(Foil:L/hr)", "Oil_flow"),
    ("NH_3 concentration off-line(NH3_offline:NH3 (g L^{-1}))", "NH3_concentration_offline"),
    ("Oxygen Uptake Rate(OUR:(g min^{-1}))", "Oxygen_Uptake_Rate"),
    ("Oxygen in percent in off-gas(O2:O20(%))", "Oxygen_in_percent_in_off_gas"),
    ("Offline Penicillin concentration(P_offline:P(g L^{-1}))", "Offline_Penicillin_concentration"),
    ("Offline Biomass concentratio(X_offline:X(g L^{-1}))", "Offline_Biomass_concentration"),
    ("Carbon evolution rate(CER:g/h)", "Carbon_evolution_rate"),
    ("Ammonia shots(NH3_shots:kgs)", "Ammonia_shots"),
    ("Viscosity(Viscosity_offline:centPoise)", "Viscosity"),
    ("Fault reference(Fault_ref:Fault ref)", "Fault_reference"),
    ("0 - Recipe driven 1 - Operator controlled(Control_ref:Control ref)", "Control_reference"),
    ("1- No Raman spec", "No_Raman_spec"),
    (" 1-Raman spec recorded", "Raman_spec_recorded"),
    ("Batch reference(Batch_ref:Batch ref)", "Batch_reference"),
    ("Fault flag", "Fault_flag"),
]

PROCESS_KEYS: list[str] = [k for k, _ in PROCESS_FIELDS]
PROCESS_COLUMNS: list[str] = [c for _, c in PROCESS_FIELDS]
KEY_TO_COLUMN: dict[str, str] = dict(PROCESS_FIELDS)

PROCESS_TEXT_KEYS = ("Cust", "Project_ID", "BatchID")
PROCESS_TIME_KEY = "Time stream"
IDENTITY_COLUMNS = ["Cust", "Project_ID", "BatchID", "Time_stream", "Scan"]

# The 35 measurements: every column after the identity block.
MEASUREMENT_COLUMNS: list[str] = PROCESS_COLUMNS[5:]
MEASUREMENT_KEYS: list[str] = PROCESS_KEYS[5:]

# The seven model inputs, in the order the scoring request sends them:
# Fs, Fw, S, T, DO2, V, pH.
MODEL_INPUT_COLUMNS = [
    "Sugar_feed_rate",
    "Water_for_injection_dilution",
    "Substrate_concentration",
    "Temperature",
    "Dissolved_oxygen_concentration",
    "Vessel_Volume",
    "pH",
]

# Raman channels: keys "2400" down to "201", one per wavenumber, no gaps.
CHANNEL_HIGH = 2400
CHANNEL_LOW = 201
CHANNEL_KEYS: list[str] = [str(c) for c in range(CHANNEL_HIGH, CHANNEL_LOW - 1, -1)]
N_CHANNELS = len(CHANNEL_KEYS)

# The scored band: channels 1300 down to 1051.
BAND_HIGH = 1300
BAND_LOW = 1051
BAND_CHANNELS: list[int] = list(range(BAND_HIGH, BAND_LOW - 1, -1))
BAND_COLUMNS: list[str] = [f"ch_{c}" for c in BAND_CHANNELS]
N_BAND = len(BAND_CHANNELS)

LOCAL_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
PLANT_ZONE = "+07:00"

PROCESS_TOPIC = "operation_metric"
SPECTRUM_TOPIC = "raman_metric"

POSITION_COLUMNS = ["topic", "partition", "offset"]

ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)


def channel_index(channel: int) -> int:
    """0-based position of a channel number in the 2,200-value channel array."""
    return CHANNEL_HIGH - channel


def process_json_schema() -> T.StructType:
    """Schema of a process message as sent: text identity, local time, doubles."""
    fields = []
    for key, _ in PROCESS_FIELDS:
        if key in PROCESS_TEXT_KEYS:
            dtype: T.DataType = T.StringType()
        elif key == PROCESS_TIME_KEY:
            dtype = T.TimestampNTZType()
        else:
            dtype = T.DoubleType()
        fields.append(T.StructField(key, dtype))
    return T.StructType(fields)


def process_result_schema() -> T.StructType:
    """The stored, scored process table: 40 reading columns plus a float prediction."""
    fields = []
    for key, col in PROCESS_FIELDS:
        if key in PROCESS_TEXT_KEYS:
            dtype: T.DataType = T.StringType()
        elif key == PROCESS_TIME_KEY:
            dtype = T.TimestampNTZType()
        else:
            dtype = T.DoubleType()
        fields.append(T.StructField(col, dtype))
    fields.append(T.StructField("prediction", T.FloatType()))
    return T.StructType(fields)


def spectrum_result_schema() -> T.StructType:
    """The stored, scored spectrum table: identity, the 250 band channels, prediction."""
    fields = [
        T.StructField("Time_stream", T.TimestampNTZType()),
        T.StructField("Cust", T.StringType()),
        T.StructField("Project_ID", T.StringType()),
        T.StructField("BatchID", T.LongType()),
        T.StructField("Scan", T.LongType()),
    ]
    fields += [T.StructField(c, T.DoubleType()) for c in BAND_COLUMNS]
    fields.append(T.StructField("prediction", T.FloatType()))
    return T.StructType(fields)
