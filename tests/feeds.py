"""Test helper for running a streaming job one step at a time."""

from barwright.streaming.runner import write_heartbeat, read_deliveries, await_queries
from tests.builders import at, make_df


class FeedSimulator:
    """Write batches to a landing directory and run the job to completion after each one."""

    def __init__(self, store, schema, job, *job_args):
        self.store = store
        self.schema = schema
        self.job = job
        self.arguments = job_args
        self.folder = f"{store.root}/landing"

    def run(self):
        stream_df = read_deliveries(self.store.spark, self.folder, self.schema)
        await_queries(self.job(self.store, stream_df, *self.arguments))

    def deliver(self, *records):
        make_df(self.schema, records).write.mode("append").parquet(self.folder)
        self.run()

    def stay_quiet_until(self, heartbeat_time):
        write_heartbeat(self.store.spark, self.folder, at(heartbeat_time))
        self.run()
