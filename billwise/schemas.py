"""Declared schemas of every table the jobs read or write.

Inputs are always read with these schemas: inference would, for example,
turn the phone number ``+14165550123`` into a number and lose its ``+``.
Money is ``decimal(18,4)``; timestamps carry no zone.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 4)
TOTAL = T.DecimalType(38, 4)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


PRODUCT = _schema(
    ("product_id", T.LongType()), ("product_name", T.StringType()),
    ("product_category", T.StringType()), ("product_type", T.StringType()),
    ("recurrent", T.StringType()), ("cost_for_call", MONEY),
    ("cost_for_sms", MONEY), ("cost_for_data", MONEY),
    ("allowance_sms", T.StringType()), ("allowance_voice", T.StringType()),
    ("allowance_data", T.StringType()), ("price", MONEY),
)

PROVINCE = _schema(
    ("province_name", T.StringType()), ("latitude", T.DoubleType()),
    ("longitude", T.DoubleType()), ("area_codes", T.ArrayType(T.StringType())),
)

_SUBSCRIBER_FIELDS = (
    ("customer_id", T.LongType()), ("first_name", T.StringType()),
    ("last_name", T.StringType()), ("gender", T.StringType()),
    ("age", T.StringType()), ("language", T.StringType()),
    ("agree_for_promo", T.IntegerType()), ("autopay_card", T.StringType()),
    ("customer_category", T.StringType()), ("status", T.StringType()),
    ("data_of_birth", T.DateType()), ("customer_since", T.StringType()),
    ("email", T.StringType()), ("region", T.StringType()),
    ("geo", T.StringType()), ("termination_date", T.DateType()),
    ("msisdn", T.StringType()),
)
SUBSCRIBER = _schema(*_SUBSCRIBER_FIELDS)
SUBSCRIBER_COLUMNS = [n for n, _ in _SUBSCRIBER_FIELDS]

# The raw layer keeps the subscriber columns, stores the birth year ("age")
# as an integer and adds the upload stamp.
SUBSCRIBER_SNAPSHOT = _schema(
    *[(n, T.IntegerType() if n == "age" else t) for n, t in _SUBSCRIBER_FIELDS],
    ("date_of_upload", T.TimestampNTZType()),
)

PRODUCT_INSTANCE = _schema(
    ("product_instance_id_pk", T.LongType()), ("customer_id_fk", T.LongType()),
    ("product_id_fk", T.LongType()), ("activation_date", T.DateType()),
    ("termination_date", T.DateType()), ("status", T.IntegerType()),
    ("distribution_channel", T.StringType()),
)

COSTED_EVENT = _schema(
    ("event_id_pk", T.LongType()), ("product_instance_id_fk", T.LongType()),
    ("calling_msisdn", T.LongType()), ("called_msisdn", T.LongType()),
    ("date_costed_event", T.TimestampNTZType()), ("duration", T.IntegerType()),
    ("number_of_sms", T.IntegerType()), ("number_of_data", T.IntegerType()),
    ("event_type", T.StringType()), ("direction", T.StringType()),
    ("roaming", T.IntegerType()), ("received_at", T.TimestampNTZType()),
)

CHARGE = _schema(
    ("charge_id_pk", T.LongType()), ("product_instance_id_fk", T.LongType()),
    ("date_charge", T.TimestampNTZType()), ("received_at", T.TimestampNTZType()),
)

PAYMENT = _schema(
    ("payment_id_pk", T.LongType()), ("customer_id_fk", T.LongType()),
    ("payment_method", T.StringType()), ("date_payment", T.TimestampNTZType()),
    ("amount", MONEY), ("received_at", T.TimestampNTZType()),
)

# Delivered subscriber files: every data field is text exactly as in the file.
DELIVERY_TEXT = _schema(*[(n, T.StringType()) for n in SUBSCRIBER_COLUMNS])
SUBSCRIBER_DELIVERY = _schema(
    ("file_name", T.StringType()), ("delivered_at", T.TimestampNTZType()),
    ("line_no", T.IntegerType()),
    *[(n, T.StringType()) for n in SUBSCRIBER_COLUMNS],
)

INPUTS: dict[str, T.StructType] = {
    "product": PRODUCT,
    "province": PROVINCE,
    "subscriber": SUBSCRIBER,
    "subscriber_snapshot": SUBSCRIBER_SNAPSHOT,
    "product_instance": PRODUCT_INSTANCE,
    "costed_event": COSTED_EVENT,
    "charge": CHARGE,
    "payment": PAYMENT,
    "subscriber_delivery": SUBSCRIBER_DELIVERY,
    "landing_file": _schema(("file_name", T.StringType()), ("delivered_at", T.TimestampNTZType()), ("content", T.StringType())),
    "sms_message": T.StructType([T.StructField("event_id_pk", T.LongType()), T.StructField("message_text", T.StringType())]),
}

# Key (first column) and required columns of the six clean-layer tables.
KEYS = {
    "product": "product_id",
    "subscriber": "customer_id",
    "product_instance": "product_instance_id_pk",
    "costed_event": "event_id_pk",
    "charge": "charge_id_pk",
    "payment": "payment_id_pk",
}

REQUIRED = {
    "product": ["product_id", "product_name"],
    "subscriber": ["customer_id", "first_name", "last_name", "gender"],
    "product_instance": ["product_instance_id_pk", "customer_id_fk", "product_id_fk"],
    "costed_event": ["event_id_pk", "product_instance_id_fk"],
    "charge": ["charge_id_pk", "product_instance_id_fk"],
    "payment": ["payment_id_pk", "customer_id_fk"],
}

# Arrival stamp of the fact feeds; it is not part of the stored row.
ARRIVAL = "received_at"
FACT_TABLES = ("costed_event", "charge", "payment")
CLEAN_TABLES = ("product", "subscriber", "product_instance",
                "costed_event", "charge", "payment")


def _stored(schema: T.StructType, *extra: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([f for f in schema.fields if f.name != ARRIVAL]
                        + [T.StructField(n, t) for n, t in extra])


# The six typed tables of the clean layer: inputs without the arrival stamp,
# usage with its cost, charges with cost, recurring flag and counter.
CLEAN = {
    "product": PRODUCT,
    "subscriber": SUBSCRIBER,
    "product_instance": PRODUCT_INSTANCE,
    "costed_event": _stored(COSTED_EVENT, ("cost", MONEY)),
    "charge": _stored(CHARGE, ("cost", MONEY), ("event_type", T.BooleanType()),
                      ("charge_counter", T.IntegerType())),
    "payment": _stored(PAYMENT),
}

# Stamped full copies of the clean tables as delivered; facts without their arrival stamp.
INPUTS.update({f"{name}_snapshot": _stored(INPUTS[name], ("date_of_upload", T.TimestampNTZType()))
               for name in ("product", "product_instance", "costed_event", "charge", "payment")})
