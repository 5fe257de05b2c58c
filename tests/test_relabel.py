"""Names and labels of Kafka samples: made-up lines with what their process's rules make of them."""

from __future__ import annotations

import datetime as dt

import pytest

from bronzeline.operators.kafka_rules import PROCESSES
from bronzeline.operators.relabel import Rule, RuleSet, relabel, relabel_processes

AT = dt.datetime(2026, 3, 2)
EXPECTED = [
    ("broker", "kafka.server<type=BrokerTopicMetrics, name=BytesInPerSec, topic=orders><>Count", "kafka_server_brokertopicmetrics_bytesinpersec", {"topic": "orders"}),
    ("broker", "kafka.server<type=BrokerTopicMetrics, name=BytesInPerSec><>OneMinuteRate", "kafka_server_brokertopicmetrics_bytesinpersec_oneminuterate_alltopics", {}),
    ("broker", "kafka.log<type=Log, name=Size, topic=orders, partition=3><>Value", "kafka_log_log_size", {"topic": "orders", "partition": "3"}),
    ("broker", "kafka.server<type=FetcherLagMetrics, name=ConsumerLag, clientId=r-0, topic=orders, partition=1><>Value", "kafka_server_fetcherlagmetrics_consumerlag",
     {"clientid": "r-0", "topic": "orders", "partition": "1"}),
    ("broker", "kafka.network<type=RequestMetrics, name=TotalTimeMs, request=Fetch><>99thPercentile", "kafka_network_requestmetrics_totaltimems",
     {"request": "Fetch", "quantile": "0.99"}),
    ("broker", "kafka.server<type=socket-server-metrics, listener=PLAIN, networkProcessor=2><>connection-count", "kafka_server_socketservermetrics_connection_count",
     {"listener": "PLAIN", "network_processor": "2"}),
    ("broker", "kafka.server<type=app-info, id=1><>Value", None, None),
    ("broker", "kafka.producer<type=producer-metrics, client-id=a><>Value", None, None),
    ("connect", "kafka.connect<type=connect-worker-metrics><>task-count", "kafka_connect_connect_worker_metrics_task_count", {"connector": "aggregate"}),
    ("connect", "kafka.connect<type=sink-task-metrics, connector=lake, task=0><>sink-record-read-rate", "kafka_connect_sink_task_metrics_sink_record_read_rate",
     {"connector": "lake", "task": "0"}),
    ("connect", "debezium.mysql<type=connector-metrics, context=streaming, server=store><>MilliSecondsBehindSource", "debezium_metrics_MilliSecondsBehindSource",
     {"plugin": "mysql", "name": "store", "context": "streaming"}),
    ("connect", "kafka.consumer<type=consumer-fetch-manager-metrics, client-id=c, topic=t><>records-lag", "kafka_consumer_consumer_fetch_manager_metrics_records_lag",
     {"client_type": "consumer", "client_id": "c", "topic": "t"}),
    ("connect", "java.lang<type=Memory><HeapMemoryUsage>used", None, None),
    ("schema_registry", "kafka.schema.registry<type=registered-count><>registered-count", "kafka_schema_registry_registered_count", {}),
    ("schema_registry", "kafka.schema.registry<type=avro-schemas-created><>created", "kafka_schema_registry_schemas_created", {"schema_type": "avro"}),
    ("controller", "kafka.controller<type=KafkaController, name=ActiveControllerCount><>Value", "kafka_controller_activecontrollercount", {}),
    ("controller", "java.lang<type=Memory><HeapMemoryUsage>used", "java_memory_heap_used", {}),
    ("controller", "kafka.log<type=LogManager, name=Size><>Value", None, None),
    ("consumer", "kafka.consumer<type=consumer-fetch-manager-metrics, client-id=c, topic=t, partition=0><>records-lag",
     "kafka_consumer_consumer_fetch_manager_metrics_records_lag", {"client_id": "c", "topic": "t", "partition": "0"}),
    ("producer", "kafka.producer<type=producer-node-metrics, client-id=p, node-id=node-1><>request-rate", "kafka_producer_producer_node_metrics_request_rate",
     {"client_id": "p", "host_id": "node-1"}),
    ("producer", "no bean", None, None),
]


def test_each_process_names_its_samples(spark):
    rows = [(AT, str(i), process, path, float(i)) for i, (process, path, _, _) in enumerate(EXPECTED)]
    lines = spark.createDataFrame(rows, "ts timestamp, instance string, process string, path string, value double")
    got = {int(r.instance): (r.metric, r.labels, r.value) for r in relabel_processes(lines, PROCESSES).collect()}
    for i, (_, path, metric, labels) in enumerate(EXPECTED):
        assert got.get(i) == (None if metric is None else (metric, labels, float(i))), path


@pytest.mark.parametrize("allowed, denied, kept", [
    ([], [], "abc"), (["d:type=*"], [], "a"), (["d:type=*,*"], ["d:id=2,type=x"], "a"), (["d:*"], [], "ab"), ([], ["e*:*"], "ab")])
def test_object_names(spark, allowed, denied, kept):
    lines = spark.createDataFrame([(AT, "a", "d<type=x><>v", 1.0), (AT, "b", "d<type=x, id=2><>v", 1.0), (AT, "c", "e.f<id=2><>v", 1.0)],
                                  "ts timestamp, instance string, path string, value double")
    rules = [Rule(r"(\w+)<.*>(.+): (.+)", "$1__$2", {"": "x", "value": "$3", "none": ""}, 5.0)]
    named = {r.instance: (r.metric, r.labels, r.value) for r in relabel(lines, RuleSet(rules, allowed, denied)).collect()}
    assert named == {i: ("f_v" if i == "c" else "d_v", {"value": "1.0"}, 5.0) for i in kept}
