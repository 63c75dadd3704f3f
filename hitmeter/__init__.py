"""Usage metering for web services, as Spark batch and streaming jobs."""

from hitmeter.settings import MeterSettings, RestartBudget, StreamSettings

__all__ = ["MeterSettings", "RestartBudget", "StreamSettings"]
