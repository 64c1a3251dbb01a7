"""Message-bus (Kafka protocol) source for telemetry envelopes.

Produces rows with Spark's envelope schema (key, value, topic, partition,
offset, timestamp, timestampType); ``rivulet.functions.envelope`` parses
them.  The connector package must be on the cluster's class path; callers
pass finished connection settings (secrets are resolved outside).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def kafka_options(bootstrap_servers: str, topic: str, *, sasl_jaas_config: str | None = None,
                  security_protocol: str = "SASL_SSL", sasl_mechanism: str = "PLAIN",
                  starting_offsets: str = "earliest", max_offsets_per_trigger: int | None = None,
                  fail_on_data_loss: bool = True, request_timeout_ms: int = 60_000,
                  session_timeout_ms: int = 60_000) -> dict[str, str]:
    """Reader options for one subscribed topic with authentication, start
    offsets, a per-batch cap and a data-loss policy (by default lost messages
    stop the stream)."""
    opts = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": str(fail_on_data_loss).lower(),
        "kafka.request.timeout.ms": str(request_timeout_ms),
        "kafka.session.timeout.ms": str(session_timeout_ms),
    }
    if sasl_jaas_config:
        opts.update({"kafka.security.protocol": security_protocol,
                     "kafka.sasl.mechanism": sasl_mechanism,
                     "kafka.sasl.jaas.config": sasl_jaas_config})
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return opts


def kafka_stream(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    """A stream of envelope rows from the message bus."""
    return spark.readStream.format("kafka").options(**options).load()
