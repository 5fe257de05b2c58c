"""Metric names and labels of Kafka's processes: what each of their exporters is configured with."""

from __future__ import annotations

from bronzeline.operators.relabel import Rule, RuleSet

_RATES = "(Count|OneMinuteRate|FiveMinuteRate|FifteenMinuteRate)"

BROKER = RuleSet(
    denied=[
        "kafka.consumer:type=*,id=*", "kafka.consumer:type=*,client-id=*", "kafka.consumer:type=*,client-id=*,node-id=*",
        "kafka.producer:type=*,id=*", "kafka.producer:type=*,client-id=*", "kafka.producer:type=*,client-id=*,node-id=*",
        "kafka.*:type=kafka-metrics-count,*", "kafka.admin.client:*",
        "kafka.server:type=*,cipher=*,protocol=*,listener=*,networkProcessor=*", "kafka.server:type=*", "kafka.server:type=app-info,id=*",
        "kafka.rest:*", "rest.utils:*", "io.confluent.common.security.jetty:*", "io.confluent.rest:*",
        "confluent.metadata.service:type=app-info,id=*", "confluent.metadata.service:type=app-info,client-id=*",
        "confluent.metadata:type=kafkaauthstore,*",
    ],
    rules=[
        Rule(r"kafka.server<type=(.+), name=(.+), clientId=(.+), topic=(.+), partition=(.*)><>Value", "kafka_server_$1_$2",
             {"clientId": "$3", "topic": "$4", "partition": "$5"}),
        Rule(r"kafka.(\w+)<type=(.+), name=(.+), topic=(.+), partition=(.+)><>Value", "kafka_$1_$2_$3", {"topic": "$4", "partition": "$5"}),
        Rule(r"kafka.server<type=(.+), name=(.+), clientId=(.+), brokerHost=(.+), brokerPort=(.+)><>(Value|Count)", "kafka_server_$1_$2",
             {"clientId": "$3", "broker": "$4:$5"}),
        Rule(r"kafka.(\w+)<type=(.+), name=(.+), (.+)=(.+), (.+)=(.+), (.+)=(.+), (.+)=(.+)><>(Count|Value)", "kafka_$1_$2_$3",
             {"$4": "$5", "$6": "$7", "$8": "$9", "$10": "$11"}),
        Rule(r"kafka.(\w+)<type=(.+), name=(.+), (.+)=(.+), (.+)=(.+), (.+)=(.+)><>(Count|Value)", "kafka_$1_$2_$3",
             {"$4": "$5", "$6": "$7", "$8": "$9"}),
        Rule(r"kafka.(\w+)<type=(.+), name=(.+), (.+)=(.+), (.+)=(.+)><>(Count|Value)", "kafka_$1_$2_$3", {"$4": "$5", "$6": "$7"}),
        Rule(r"kafka.(\w+)<type=(.+), name=(.+), (.+)=(.*), (.+)=(.+)><>(\d+)thPercentile", "kafka_$1_$2_$3",
             {"$4": "$5", "$6": "$7", "quantile": "0.$8"}),
        Rule(r"kafka.(\w+)<type=(.+), (.+)=(.+), (.+)=(.+), (.+)=(.+)><>Value", "kafka_$1_$2", {"$3": "$4", "$5": "$6", "$7": "$8"}),
        Rule(r"kafka.(\w+)<type=(.+), name=(.+), (.+)=(.+)><>(Count|Value)", "kafka_$1_$2_$3", {"$4": "$5"}),
        Rule(r"kafka.(\w+)<type=(.+), (.+)=(.+), (.+)=(.+)><>(Count|Value)", "kafka_$1_$2", {"$3": "$4", "$5": "$6"}),
        Rule(r"kafka.(\w+)<type=(.+), name=(.+)><>(Count|Value)", "kafka_$1_$2_$3"),
        Rule(r"kafka.(\w+)<type=(.+), (.+)=(.+)><>Value", "kafka_$1_$2", {"$3": "$4"}),
        Rule(r"kafka.server<type=KafkaRequestHandlerPool, name=RequestHandlerAvgIdlePercent><>OneMinuteRate",
             "kafka_server_kafkarequesthandlerpool_requesthandleravgidlepercent_total"),
        Rule(r"kafka.server<type=socket-server-metrics, clientSoftwareName=(.+), clientSoftwareVersion=(.+), listener=(.+), networkProcessor=(.+)><>connections",
             "kafka_server_socketservermetrics_connections",
             {"client_software_name": "$1", "client_software_version": "$2", "listener": "$3", "network_processor": "$4"}),
        Rule(r"kafka.server<type=socket-server-metrics, listener=(.+), networkProcessor=(.+)><>(.+):", "kafka_server_socketservermetrics_$3",
             {"listener": "$1", "network_processor": "$2"}),
        Rule(r"kafka.coordinator.(\w+)<type=(.+), name=(.+)><>(Count|Value)", "kafka_coordinator_$1_$2_$3"),
        Rule(r"kafka.(\w+)<type=(.+), name=(.+), (.+)=(.*)><>(\d+)thPercentile", "kafka_$1_$2_$3", {"$4": "$5", "quantile": "0.$6"}),
        Rule(r"kafka.(\w+)<type=(.+), name=(.+)><>(\d+)thPercentile", "kafka_$1_$2_$3", {"quantile": "0.$4"}),
        Rule(r"confluent.(\w+)<type=(.+), (.+)=(.+), (.+)=(.+), (.+)=(.+)><>(Value|Count)", "confluent_$1_$2", {"$3": "$4", "$5": "$6", "$7": "$8"}),
        Rule(r"confluent.(.+)<type=(.+), (.+)=(.+), (.+)=(.+)><>Value", "confluent_$1_$2", {"$3": "$4", "$5": "$6"}),
        Rule(r"confluent.metadata.service<type=(.+), (.+)=(.+), (.+)=(.+)><>(.+):", "$1", {"$2": "$3", "$4": "$5", "attribute_name": "$6"}),
        Rule(r"confluent.(.+)<type=(.+), (.+)=(.+)><>Value", "confluent_$1_$2", {"$3": "$4"}),
        Rule(r"confluent.(.+)<type=(.+), (.+)=(.+)><>(.+):", "confluent_$1_$2", {"$3": "$4", "attribute_name": "$5"}),
        Rule(r"kafka.server<type=(Produce|Fetch|Request), user=(.+), client-id=(.+)><>(.+):", "kafka_server_$1_$4", {"user": "$2", "client-id": "$3"}),
        Rule(r"kafka.server<type=(Produce|Fetch|Request), user=(.+)><>(.+):", "kafka_server_$1_$3", {"user": "$2"}),
        Rule(r"kafka.server<type=(Produce|Fetch|Request), client-id=(.+)><>(.+):", "kafka_server_$1_$3", {"client-id": "$2"}),
        Rule(r"kafka.server<type=BrokerTopicMetrics, name=(MessagesInPerSec|BytesInPerSec|BytesOutPerSec|TotalProduceRequestsPerSec|"
             rf"TotalFetchRequestsPerSec), topic=(.+)><>{_RATES}", "kafka_server_brokertopicmetrics_$1_$3", {"topic": "$2"}),
        Rule(rf"kafka.server<type=BrokerTopicMetrics, name=(MessagesInPerSec|BytesInPerSec|BytesOutPerSec)><>{_RATES}",
             "kafka_server_brokertopicmetrics_$1_$2_alltopics"),
        Rule(rf"kafka.network<type=RequestMetrics, name=RequestsPerSec, request=(.+), version=([0-9]+)><>{_RATES}",
             "kafka_network_requestmetrics_requestspersec_$3", {"request": "$1"}),
    ])

#: Clients that run inside connect workers and the schema registry.
_CLIENTS = [
    Rule(r"kafka.(.+)<type=app-info, client-id=(.+)><>(.+): (.+)", "kafka_$1_app_info", {"client_type": "$1", "client_id": "$2", "$3": "$4"}, 1.0),
    Rule(r"kafka.(.+)<type=(.+), (.+)=(.+), (.+)=(.+), (.+)=(.+)><>(.+):", "kafka_$1_$2_$9", {"client_type": "$1", "$3": "$4", "$5": "$6", "$7": "$8"}),
    Rule(r"kafka.(.+)<type=(.+), (.+)=(.+), (.+)=(.+)><>(.+):", "kafka_$1_$2_$7", {"client_type": "$1", "$3": "$4", "$5": "$6"}),
    Rule(r"kafka.(.+)<type=(.+), (.+)=(.+)><>(.+):", "kafka_$1_$2_$5", {"client_type": "$1", "$3": "$4"}),
    Rule(r"kafka.(.+)<type=(.+)><>(.+):", "kafka_$1_$2_$3", {"client_type": "$1"}),
]

_REPLICATOR = ("confluent.replicator<type=confluent-replicator-task-metrics, confluent-replicator-(.*)=(.+), confluent-replicator-(.+)=(.+), "
               "confluent-replicator-(.+)=(.+), confluent-replicator-(.+)=(.+)><>")

CONNECT = RuleSet(
    lower_names=False,
    allowed=[
        "kafka.connect:type=app-info,client-id=*", "kafka.connect:type=connect-worker-rebalance-metrics",
        "kafka.connect:type=connect-coordinator-metrics,*", "kafka.connect:type=connect-metrics,*", "kafka.connect:type=connect-worker-metrics",
        "kafka.connect:type=connect-worker-metrics,*", "kafka.connect:type=connector-metrics,*", "kafka.connect:type=*-task-metrics,*",
        "kafka.connect:type=task-error-metrics,*", "confluent.replicator:type=confluent-replicator-task-metrics,*", "kafka.consumer:*",
        "kafka.producer:*", "kafka.secret.registry:*", "kafka.connect.oracle.cdc:*", "com.mongodb.kafka.connect:*", "debezium.mysql:*",
        "debezium.sql_server:*", "debezium.mongodb:*", "debezium.postgres:*", "debezium.confluent.oracle:*",
    ],
    denied=["kafka.admin.client:*", "kafka.consumer:type=*,id=*", "kafka.producer:type=*,id=*", "kafka.producer:client-id=confluent.monitoring*,*",
            "kafka.*:type=kafka-metrics-count,*"],
    rules=[
        Rule(r"kafka.connect<type=app-info, client-id=(.+)><>(.+): (.+)", "kafka_connect_app_info", {"client-id": "$1", "$2": "$3"}, 1.0),
        Rule(r"kafka.connect<type=connect-worker-rebalance-metrics><>([^:]+)", "kafka_connect_connect_worker_rebalance_metrics_$1"),
        Rule(r"kafka.connect<type=(.+), client-id=(.+)><>([^:]+)", "kafka_connect_$1_$3", {"client_id": "$2"}),
        Rule(r"kafka.connect<type=connect-worker-metrics><>([^:]+)", "kafka_connect_connect_worker_metrics_$1", {"connector": "aggregate"}),
        Rule(r"kafka.connect<type=connect-worker-metrics, connector=(.+)><>([^:]+)", "kafka_connect_connect_worker_metrics_$2", {"connector": "$1"}),
        Rule(r"kafka.connect<type=connector-metrics, connector=(.+)><>(.+): (.+)", "kafka_connect_connector_metrics", {"connector": "$1", "$2": "$3"}, 1.0),
        Rule(r"debezium.([^:]+)<type=connector-metrics, context=([^,]+), server=([^,]+), key=([^>]+)><>RowsScanned", "debezium_metrics_RowsScanned",
             {"plugin": "$1", "name": "$3", "context": "$2", "table": "$4"}),
        Rule(r"debezium.([^:]+)<type=connector-metrics, server=([^,]+), task=([^,]+), context=([^,]+), database=([^>]+)>([^:]+)", "debezium_metrics_$6",
             {"plugin": "$1", "name": "$2", "task": "$3", "context": "$4", "database": "$5"}),
        Rule(r"debezium.([^:]+)<type=connector-metrics, server=([^,]+), task=([^,]+), context=([^>]+)>([^:]+)", "debezium_metrics_$5",
             {"plugin": "$1", "name": "$2", "task": "$3", "context": "$4"}),
        Rule(r"debezium.([^:]+)<type=connector-metrics, context=([^,]+), server=([^>]+)>([^:]+)", "debezium_metrics_$4",
             {"plugin": "$1", "name": "$3", "context": "$2"}),
        Rule(r"com.mongodb.kafka.connect<type=(.+)-task-metrics, connector=(.+), task=(.+)><>(.+): (.+)", "kafka_connect_mongodb_$1_task_metrics_$4",
             {"connector": "$2", "task": "$3"}),
        Rule(r"kafka.connect<type=(.+)-task-metrics, connector=(.+), task=(\d+)><>(.+): (.+)", "kafka_connect_$1_task_metrics_$4",
             {"connector": "$2", "task": "$3"}),
        Rule(r"kafka.connect<type=task-error-metrics, connector=(.+), task=(\d+)><>([^:]+)", "kafka_connect_task_error_metrics_$3",
             {"connector": "$1", "task": "$2"}),
        Rule(_REPLICATOR + r"confluent-replicator-task-topic-partition-(.*): (.*)", "confluent_replicator_task_metrics_$9",
             {"$1": "$2", "$3": "$4", "$5": "$6", "$7": "$8"}),
        Rule(_REPLICATOR + r"(confluent-replicator-destination-cluster|confluent-replicator-source-cluster|confluent-replicator-destination-topic-name): (.*)",
             "confluent_replicator_task_metrics_info", {"$1": "$2", "$3": "$4", "$5": "$6", "$7": "$8", "$9": "$10"}, 1.0),
        *_CLIENTS,
    ])

SCHEMA_REGISTRY = RuleSet(
    allowed=[
        "kafka.schema.registry:type=jetty-metrics", "kafka.schema.registry:type=jersey-metrics", "kafka.schema.registry:type=app-info,id=*",
        "kafka.schema.registry:type=registered-count", "kafka.schema.registry:type=json-schema*", "kafka.schema.registry:type=protobuf-schemas*",
        "kafka.schema.registry:type=avro-schemas*", "kafka.schema.registry:type=kafka.schema.registry-metrics,client-id=*",
        "kafka.schema.registry:type=kafka.schema.registry-coordinator-metrics,client-id=*", "kafka.consumer:*", "kafka.producer:*",
    ],
    denied=["kafka.producer:type=app-info,client-id=*", "kafka.consumer:type=app-info,client-id=*", "kafka.admin.client:*",
            "kafka.consumer:type=*,id=*", "kafka.producer:type=*,id=*", "kafka.*:type=kafka-metrics-count,*"],
    rules=[
        Rule(r"kafka.schema.registry<type=jetty-metrics>([^:]+):", "kafka_schema_registry_jetty_metrics_$1"),
        Rule(r"kafka.schema.registry<type=jersey-metrics>([^:]+):", "kafka_schema_registry_jersey_metrics_$1"),
        Rule(r"kafka.schema.registry<type=app-info, id=(.+)><>(.+): (.+)", "kafka_schema_registry_app_info", {"client-id": "$1", "$2": "$3"}, 1.0),
        Rule(r"kafka.schema.registry<type=registered-count>([^:]+):", "kafka_schema_registry_registered_count"),
        Rule(r"kafka.schema.registry<type=(\w+)-schemas-(\w+)>([^:]+):", "kafka_schema_registry_schemas_$2", {"schema_type": "$1"}),
        Rule(r"kafka.schema.registry<type=(.+), client-id=(.+)><>([^:]+):", "kafka_schema_registry_$1_$3", {"client_id": "$2"}),
        *_CLIENTS,
    ])

CONTROLLER = RuleSet(
    denied=["kafka.server:type=BrokerTopicMetrics,*", "kafka.log:*", "kafka.network:type=RequestMetrics,*", "kafka.consumer:*", "kafka.producer:*"],
    rules=[
        Rule(r"kafka.controller<type=KafkaController, name=ActiveControllerCount><>Value", "kafka_controller_activecontrollercount"),
        Rule(r"kafka.server<type=MetadataQuorum, name=(.+)><>Value", "kafka_server_metadataquorum_$1"),
        Rule(r"kafka.metadata<type=(.+), name=(.+)><>Value", "kafka_metadata_$1_$2"),
        Rule(r"kafka.raft<type=raft-metrics, name=(.+)><>Value", "kafka_raft_metrics_$1"),
        Rule(r"kafka.controller<type=ControllerEventManager, name=(.+)><>(Count|OneMinuteRate)", "kafka_controller_eventmanager_$1"),
        Rule(r"java.lang<type=Memory><HeapMemoryUsage>used", "java_memory_heap_used"),
    ])

CONSUMER = RuleSet(lower_labels=False, rules=[
    Rule(r"kafka.consumer<type=app-info, client-id=(.+)><>(.+): (.+)", "kafka_consumer_app_info", {"client-id": "$1", "$2": "$3"}, 1.0),
    Rule(r"kafka.consumer<type=(.+), client-id=(.+), node-id=(.+)><>(.+):", "kafka_consumer_$1_$4", {"client-id": "$2", "host-id": "$3"}),
    Rule(r"kafka.consumer<type=(.+), client-id=(.+), topic=(.+), partition=(.+)><>(.+):", "kafka_consumer_$1_$5",
         {"client-id": "$2", "topic": "$3", "partition": "$4"}),
    Rule(r"kafka.consumer<type=(.+), client-id=(.+), topic=(.+)><>(.+):", "kafka_consumer_$1_$4", {"client-id": "$2", "topic": "$3"}),
    Rule(r"kafka.consumer<type=(.+), client-id=(.+)><>(.+):", "kafka_consumer_$1_$3", {"client-id": "$2"}),
])

PRODUCER = RuleSet(lower_labels=False, rules=[
    Rule(r"kafka.producer<type=app-info, client-id=(.+)><>(.+): (.+)", "kafka_producer_app_info", {"client-id": "$1", "$2": "$3"}, 1.0),
    Rule(r"kafka.producer<type=(.+), client-id=(.+), node-id=(node-[0-9]+)><>(.+):", "kafka_producer_$1_$4", {"client-id": "$2", "host-id": "$3"}),
    Rule(r"kafka.producer<type=(.+), client-id=(.+), topic=([-\w]+)><>(.+):", "kafka_producer_$1_$4", {"client-id": "$2", "topic": "$3"}),
    Rule(r"kafka.producer<type=(.+), client-id=(.+)><>(.+):", "kafka_producer_$1_$3", {"client-id": "$2"}),
])

PROCESSES = {"broker": BROKER, "connect": CONNECT, "schema_registry": SCHEMA_REGISTRY, "controller": CONTROLLER, "consumer": CONSUMER, "producer": PRODUCER}
