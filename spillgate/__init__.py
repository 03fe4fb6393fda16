"""Record processing on Spark that tolerates bad data.

Every record is accepted, filtered or dead-lettered. A dead letter keeps its raw bytes and source position,
and a policy decides where it is routed. See `plans.flow` for the processing, `plans.policies` for the
policies, `streaming.application` for running them, and `jobs` for ready-made jobs.
"""

import sys

from pyspark import cloudpickle

from spillgate.operators.guarded import guarded_keep, guarded_key
from spillgate.operators.routing import Resolver, Rule, Rules, Topic
from spillgate.operators.steps import keep, reject, require, select_key
from spillgate.plans.flow import Flow
from spillgate.plans.policies import Policies, Publisher
from spillgate.sinks.clients import Client
from spillgate.sinks.folders import Folder
from spillgate.sinks.restrictions import RestrictedTopics
from spillgate.sinks.topics import KafkaTopics, TopicTables
from spillgate.sources.logs import KafkaLog, StoredLog
from spillgate.streaming.application import Application, ApplicationStopped
from spillgate.streaming.progress import Progress
from spillgate.streaming.runner import SharedTables

__all__ = [
    "Application",
    "ApplicationStopped",
    "Client",
    "Flow",
    "Folder",
    "KafkaLog",
    "KafkaTopics",
    "Policies",
    "Progress",
    "Publisher",
    "Resolver",
    "RestrictedTopics",
    "Rule",
    "Rules",
    "SharedTables",
    "StoredLog",
    "Topic",
    "TopicTables",
    "guarded_keep",
    "guarded_key",
    "keep",
    "reject",
    "require",
    "select_key",
]

# Pickle the few functions that run in tasks by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
