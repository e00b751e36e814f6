"""Column layouts of the station-mapping and vehicle datasets.

Only the layouts live here; the operators themselves take column names as arguments.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Station mapping: the key pair and the columns carried from the inbound files.
STATION_KEY = ("tokheim_id_company_station", "sap_station_number")
STATION_COLUMNS = ("tokheim_id_company_station", "sap_station_number", "station_name", "note")
INGEST_PARTS = ("ingest_year", "ingest_month", "ingest_day")
STATION_LANDING_COLUMNS = STATION_COLUMNS + ("ingest_timestamp",) + INGEST_PARTS
STATION_STAGING_COLUMNS = ("tokheim_id_company_station", "sap_station_number", "ingest_timestamp")

# Vehicle landing: the 30 expected source columns and the type an absent one gets.
VEHICLE_SOURCE_TYPES = {
    "companyId": "string",
    "companyBrand": "string",
    "model": "string",
    "registrationNumber": "string",
    "tankCapacity": "int",
    "batteryCapacity": "int",
    "initialOdometer": "int",
    "lastOdometer": "int",
    "leasingStartDate": "bigint",
    "vehicleDate": "bigint",
    "vehicleType": "string",
    "euRegistered": "string",
    "code": "string",
    "creationDate": "timestamp",
    "lastModifiedDate": "timestamp",
    "co2": "int",
    "powerSupply": "string",
    "chassisNumber": "string",
    "horsePower": "string",
    "targetConsumption": "string",
    "leasingCompany": "string",
    "leasingContractRef": "string",
    "wltpRange": "int",
    "connectorType": "string",
    "maxPowerAc": "int",
    "maxPowerDc": "int",
    "ingest_timestamp": "timestamp",
    "ingest_year": "int",
    "ingest_month": "int",
    "ingest_day": "int",
}

# Columns added to the vehicle feed later; older files lack them.
VEHICLE_LATER_COLUMNS = (
    "powerSupply", "chassisNumber", "horsePower", "targetConsumption", "leasingCompany",
    "leasingContractRef", "wltpRange", "connectorType", "maxPowerAc", "maxPowerDc",
)

# Source column -> (staging column, staging type). Epoch-millisecond columns become timestamps.
VEHICLE_STAGING_MAP = {
    "companyId": ("company_id", "string"),
    "companyBrand": ("company_brand", "string"),
    "model": ("model", "string"),
    "registrationNumber": ("registration_number", "string"),
    "tankCapacity": ("tank_capacity", "int"),
    "batteryCapacity": ("battery_capacity", "int"),
    "initialOdometer": ("initial_odometer", "int"),
    "lastOdometer": ("last_odometer", "int"),
    "leasingStartDate": ("leasing_start_date", "epoch_millis"),
    "vehicleDate": ("vehicle_date", "epoch_millis"),
    "vehicleType": ("vehicle_type", "string"),
    "euRegistered": ("eu_registered", "string"),
    "code": ("code", "string"),
    "creationDate": ("creation_date", "timestamp"),
    "lastModifiedDate": ("last_modified_date", "timestamp"),
    "co2": ("co2", "int"),
    "powerSupply": ("power_supply", "string"),
    "chassisNumber": ("chassis_number", "string"),
    "horsePower": ("horse_power", "string"),
    "targetConsumption": ("target_consumption", "string"),
    "leasingCompany": ("leasing_company", "string"),
    "leasingContractRef": ("leasing_contract_ref", "string"),
    "wltpRange": ("wltp_range", "int"),
    "connectorType": ("connector_type", "string"),
    "maxPowerAc": ("max_power_ac", "int"),
    "maxPowerDc": ("max_power_dc", "int"),
    "ingest_timestamp": ("ingest_timestamp", "timestamp"),
}

VEHICLE_KEY = "vehicle_key"
VEHICLE_KEY_PARTS = ("companyId", "code")
VEHICLE_TRACKED = "last_modified_date"
VEHICLE_CREATED = "creation_date"

VEHICLE_STAGING_COLUMNS = (VEHICLE_KEY,) + tuple(t for t, _ in VEHICLE_STAGING_MAP.values())

# Columns a Type 1 overwrite replaces: every staging column but the key, the tracked
# version and the load time.
VEHICLE_ATTRIBUTES = tuple(
    c for c in VEHICLE_STAGING_COLUMNS if c not in (VEHICLE_KEY, VEHICLE_TRACKED, "ingest_timestamp")
)

HISTORY_COLUMNS = ("valid_from", "valid_to", "is_current")
VEHICLE_DIMENSION_COLUMNS = VEHICLE_STAGING_COLUMNS + HISTORY_COLUMNS


def _spark_type(name: str) -> T.DataType:
    return {
        "string": T.StringType(),
        "int": T.IntegerType(),
        "bigint": T.LongType(),
        "timestamp": T.TimestampType(),
        "epoch_millis": T.TimestampType(),
        "boolean": T.BooleanType(),
    }[name]


def vehicle_staging_schema() -> T.StructType:
    fields = [T.StructField(VEHICLE_KEY, T.StringType())]
    fields += [T.StructField(t, _spark_type(k)) for t, k in VEHICLE_STAGING_MAP.values()]
    return T.StructType(fields)


def vehicle_dimension_schema() -> T.StructType:
    return T.StructType(
        vehicle_staging_schema().fields
        + [
            T.StructField("valid_from", T.TimestampType()),
            T.StructField("valid_to", T.TimestampType()),
            T.StructField("is_current", T.BooleanType()),
        ]
    )


def vehicle_source_schema() -> T.StructType:
    return T.StructType([T.StructField(c, _spark_type(t)) for c, t in VEHICLE_SOURCE_TYPES.items()])


def station_landing_schema() -> T.StructType:
    return T.StructType(
        [T.StructField(c, T.StringType()) for c in STATION_COLUMNS]
        + [T.StructField("ingest_timestamp", T.TimestampType())]
        + [T.StructField(c, T.StringType()) for c in INGEST_PARTS]
    )


def station_staging_schema() -> T.StructType:
    return T.StructType(
        [
            T.StructField("tokheim_id_company_station", T.StringType()),
            T.StructField("sap_station_number", T.StringType()),
            T.StructField("ingest_timestamp", T.TimestampType()),
        ]
    )
