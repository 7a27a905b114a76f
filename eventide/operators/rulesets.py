"""The two bundled metric rule sets: broker metrics, and store plus search-engine metrics.

Patterns, templates, labels and types are configuration values stated exactly as the
deployed exporter configurations give them, in their match order. Label pairs are
(key template, value template).
"""

from __future__ import annotations

from eventide.operators.metrics import AllowEntry, MetricRule, RuleSet

# Broker rules, in match order: (pattern, name template, labels, type).
BROKER_RULES = (
    MetricRule(r"kafka.cluster<type=(.+), name=(.+), topic=(.+), partition=(.+)><>Value",
               "kafka_cluster_$1_$2", (("topic", "$3"), ("partition", "$4"))),
    MetricRule(r"kafka.log<type=Log, name=(.+), topic=(.+), partition=(.+)><>Value",
               "kafka_log_$1", (("topic", "$2"), ("partition", "$3"))),
    MetricRule(r"kafka.controller<type=(.+), name=(.+)><>(Count|Value)", "kafka_controller_$1_$2"),
    MetricRule(r"kafka.network<type=(.+), name=(.+)><>Value", "kafka_network_$1_$2"),
    MetricRule(r"kafka.network<type=(.+), name=(.+)PerSec, request=(.+)><>Count",
               "kafka_network_$1_$2_total", (("request", "$3"),)),
    MetricRule(r"kafka.network<type=(.+), name=(\w+), networkProcessor=(.+)><>Count",
               "kafka_network_$1_$2", (("request", "$3"),), "COUNTER"),
    MetricRule(r"kafka.network<type=(.+), name=(\w+), request=(\w+)><>Count",
               "kafka_network_$1_$2", (("request", "$3"),)),
    MetricRule(r"kafka.network<type=(.+), name=(\w+)><>Count", "kafka_network_$1_$2"),
    MetricRule(r"kafka.server<type=(.+), name=(.+)PerSec\w*, topic=(.+)><>Count",
               "kafka_server_$1_$2_total", (("topic", "$3"),)),
    MetricRule(r"kafka.server<type=(.+), name=(.+)PerSec\w*><>Count", "kafka_server_$1_$2_total", (), "COUNTER"),
    MetricRule(r"kafka.server<type=(.+), name=(.+), clientId=(.+), topic=(.+), partition=(.*)><>(Count|Value)",
               "kafka_server_$1_$2", (("clientId", "$3"), ("topic", "$4"), ("partition", "$5"))),
    MetricRule(r"kafka.server<type=(.+), name=(.+), topic=(.+), partition=(.*)><>(Count|Value)",
               "kafka_server_$1_$2", (("topic", "$3"), ("partition", "$4"))),
    MetricRule(r"kafka.server<type=(.+), name=(.+), topic=(.+)><>(Count|Value)",
               "kafka_server_$1_$2", (("topic", "$3"),), "COUNTER"),
    MetricRule(r"kafka.server<type=(.+), name=(.+), clientId=(.+), brokerHost=(.+), brokerPort=(.+)><>(Count|Value)",
               "kafka_server_$1_$2", (("clientId", "$3"), ("broker", "$4:$5"))),
    MetricRule(r"kafka.server<type=(.+), name=(.+), clientId=(.+)><>(Count|Value)",
               "kafka_server_$1_$2", (("clientId", "$3"),)),
    MetricRule(r"kafka.server<type=(.+), name=(.+)><>(Count|Value)", "kafka_server_$1_$2"),
    MetricRule(r"kafka.(\w+)<type=(.+), name=(.+)PerSec\w*><>Count", "kafka_$1_$2_$3_total"),
    MetricRule(r"kafka.(\w+)<type=(.+), name=(.+)PerSec\w*, topic=(.+)><>Count",
               "kafka_$1_$2_$3_total", (("topic", "$4"),), "COUNTER"),
    MetricRule(r"kafka.(\w+)<type=(.+), name=(.+)PerSec\w*, topic=(.+), partition=(.+)><>Count",
               "kafka_$1_$2_$3_total", (("topic", "$4"), ("partition", "$5")), "COUNTER"),
    MetricRule(r"kafka.(\w+)<type=(.+), name=(.+)><>(Count|Value)", "kafka_$1_$2_$3_$4", (), "COUNTER"),
    MetricRule(r"kafka.(\w+)<type=(.+), name=(.+), (\w+)=(.+)><>(Count|Value)",
               "kafka_$1_$2_$3_$6", (("$4", "$5"),)),
)

# Store allowlist: bean-name patterns of the beans the store exporter collects.
STORE_ALLOWLIST = (
    "org.apache.cassandra.metrics:type=ColumnFamily,name=RangeLatency,*",
    "org.apache.cassandra.metrics:type=ColumnFamily,name=LiveSSTableCount,*",
    "org.apache.cassandra.metrics:type=ColumnFamily,name=SSTablesPerReadHistogram,*",
    "org.apache.cassandra.metrics:type=ColumnFamily,name=SpeculativeRetries,*",
    "org.apache.cassandra.metrics:type=ColumnFamily,name=MemtableOnHeapSize,*",
    "org.apache.cassandra.metrics:type=ColumnFamily,name=MemtableSwitchCount,*",
    "org.apache.cassandra.metrics:type=ColumnFamily,name=MemtableLiveDataSize,*",
    "org.apache.cassandra.metrics:type=ColumnFamily,name=MemtableColumnsCount,*",
    "org.apache.cassandra.metrics:type=ColumnFamily,name=MemtableOffHeapSize,*",
    "org.apache.cassandra.metrics:type=ColumnFamily,name=BloomFilterFalsePositives,*",
    "org.apache.cassandra.metrics:type=ColumnFamily,name=BloomFilterFalseRatio,*",
    "org.apache.cassandra.metrics:type=ColumnFamily,name=BloomFilterDiskSpaceUsed,*",
    "org.apache.cassandra.metrics:type=ColumnFamily,name=BloomFilterOffHeapMemoryUsed,*",
    "org.apache.cassandra.metrics:type=ColumnFamily,name=SnapshotsSize,*",
    "org.apache.cassandra.metrics:type=ColumnFamily,name=TotalDiskSpaceUsed,*",
    "org.apache.cassandra.metrics:type=CQL,name=RegularStatementsExecuted,*",
    "org.apache.cassandra.metrics:type=CQL,name=PreparedStatementsExecuted,*",
    "org.apache.cassandra.metrics:type=Compaction,name=PendingTasks,*",
    "org.apache.cassandra.metrics:type=Compaction,name=CompletedTasks,*",
    "org.apache.cassandra.metrics:type=Compaction,name=BytesCompacted,*",
    "org.apache.cassandra.metrics:type=Compaction,name=TotalCompactionsCompleted,*",
    "org.apache.cassandra.metrics:type=ClientRequest,name=Latency,*",
    "org.apache.cassandra.metrics:type=ClientRequest,name=Unavailables,*",
    "org.apache.cassandra.metrics:type=ClientRequest,name=Timeouts,*",
    "org.apache.cassandra.metrics:type=Storage,name=Exceptions,*",
    "org.apache.cassandra.metrics:type=Storage,name=TotalHints,*",
    "org.apache.cassandra.metrics:type=Storage,name=TotalHintsInProgress,*",
    "org.apache.cassandra.metrics:type=Storage,name=Load,*",
    "org.apache.cassandra.metrics:type=Connection,name=TotalTimeouts,*",
    "org.apache.cassandra.metrics:type=ThreadPools,name=CompletedTasks,*",
    "org.apache.cassandra.metrics:type=ThreadPools,name=PendingTasks,*",
    "org.apache.cassandra.metrics:type=ThreadPools,name=ActiveTasks,*",
    "org.apache.cassandra.metrics:type=ThreadPools,name=TotalBlockedTasks,*",
    "org.apache.cassandra.metrics:type=ThreadPools,name=CurrentlyBlockedTasks,*",
    "org.apache.cassandra.metrics:type=DroppedMessage,name=Dropped,*",
    "org.apache.cassandra.metrics:type=Cache,scope=KeyCache,name=HitRate,*",
    "org.apache.cassandra.metrics:type=Cache,scope=KeyCache,name=Hits,*",
    "org.apache.cassandra.metrics:type=Cache,scope=KeyCache,name=Requests,*",
    "org.apache.cassandra.metrics:type=Cache,scope=KeyCache,name=Entries,*",
    "org.apache.cassandra.metrics:type=Cache,scope=KeyCache,name=Size,*",
    "org.apache.cassandra.metrics:type=Streaming,name=TotalIncomingBytes,*",
    "org.apache.cassandra.metrics:type=Streaming,name=TotalOutgoingBytes,*",
    "org.apache.cassandra.metrics:type=Client,name=connectedNativeClients,*",
    "org.apache.cassandra.metrics:type=Client,name=connectedThriftClients,*",
    "org.apache.cassandra.metrics:type=Table,name=WriteLatency,*",
    "org.apache.cassandra.metrics:type=Table,name=ReadLatency,*",
    "org.apache.cassandra.net:type=FailureDetector,*",
    "org.elasticsearch.cluster:*",
    "org.elasticsearch.node:*",
    "org.elasticsearch.index:*",
)

# Store and search-engine rules, in match order. Where a rule states its type twice, the
# last statement counts (GAUGE for the httpServer rule).
STORE_RULES = (
    MetricRule(r"org.apache.cassandra.metrics<type=(Connection|Streaming), scope=(\S*), name=(\S*)><>(Count|Value)",
               "cassandra_$1_$3", (("address", "$2"),)),
    MetricRule(r"org.apache.cassandra.metrics<type=(ColumnFamily), name=(RangeLatency)><>(Mean)",
               "cassandra_$1_$2_$3"),
    MetricRule(r"org.apache.cassandra.net<type=(FailureDetector)><>(DownEndpointCount)", "cassandra_$1_$2"),
    MetricRule(r"org.apache.cassandra.metrics<type=(Keyspace), keyspace=(\S*), name=(\S*)><>(Count|Mean|95thPercentile)",
               "cassandra_$1_$3_$4", (("$1", "$2"),)),
    MetricRule(r"org.apache.cassandra.metrics<type=(Table), keyspace=(\S*), scope=(\S*), name=(\S*)><>(Count|Mean|95thPercentile)",
               "cassandra_$1_$4_$5", (("keyspace", "$2"), ("table", "$3"))),
    MetricRule(r"org.apache.cassandra.metrics<type=(ClientRequest), scope=(\S*), name=(\S*)><>(Count|Mean|95thPercentile)",
               "cassandra_$1_$3_$4", (("type", "$2"),)),
    MetricRule(r"org.apache.cassandra.metrics<type=(\S*)(?:, ((?!scope)\S*)=(\S*))?(?:, scope=(\S*))?, name=(\S*)><>(Count|Value)",
               "cassandra_$1_$5", (("$1", "$4"), ("$2", "$3"))),
    MetricRule(r"org.elasticsearch.cluster<name=([a-zA-Z_ 0-9]+)><>(MetadataVersion|ClusterStateVersion|NumberOfPendingTasks|MaxTaskWaitTimeMillis|AliveNodeCount|DeadNodeCount)",
               "elasticsearch_cluster_$2", (), "GAUGE"),
    MetricRule(r"org.elasticsearch.node<type=(transport)><>(\w*)", "elasticsearch_node_$1_$2"),
    MetricRule(r"org.elasticsearch.node<type=(threadPool), name=(\S*)><>(\w*)",
               "elasticsearch_node_$1_$3", (("name", "$2"),), "GAUGE"),
    MetricRule(r"org.elasticsearch.node<type=(httpServer)><>(\w*)", "elasticsearch_node_$1_$2", (), "GAUGE"),
    MetricRule(r"org.elasticsearch.index<type=(Index), name=(\S*)><>(IndexStatusCode)",
               "elasticsearch_$1_$3", (("name", "$2"),), "GAUGE"),
    MetricRule(r"org.elasticsearch.index<type=(IndexShard), scope=(\S*)><>(\w*InBytes)",
               "elasticsearch_$1_$3", (("scope", "$2"),), "GAUGE"),
    MetricRule(r"org.elasticsearch.index<type=(IndexShard), scope=(\S*)><>(\w*)",
               "elasticsearch_$1_$3", (("scope", "$2"),), "COUNTER"),
    MetricRule(r"org.elasticsearch.index<type=(IndexShard), name=(\S*), scope=(\S*)><>(\w*InBytes)",
               "elasticsearch_$1_$4", (("index", "$2"), ("scope", "$3")), "GAUGE"),
    MetricRule(r"org.elasticsearch.index<type=(IndexShard), name=(\S*), scope=(\S*)><>(\w*)",
               "elasticsearch_$1_$4", (("index", "$2"), ("scope", "$3")), "COUNTER"),
)

BROKER_RULE_SET = RuleSet(rules=BROKER_RULES)
STORE_RULE_SET = RuleSet(rules=STORE_RULES, allow=tuple(AllowEntry.parse(a) for a in STORE_ALLOWLIST),
                         lowercase_label_keys=True)
