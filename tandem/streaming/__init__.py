"""Structured Streaming: the micro-batch sequencer, stateful processors and pipelines."""
