"""Inputs and outputs: table readers, landing-folder scope and lineage, sinks."""
