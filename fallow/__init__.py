"""Find, check and deactivate dormant accounts from large audit logs with Apache Spark."""

from fallow.policy import Gates, InvalidPolicy, Policy
from fallow.storage.warehouse import Warehouse

__all__ = ["Gates", "InvalidPolicy", "Policy", "Warehouse"]
