"""Readers and writers: edge lists, CSV graphs, GraphML, reports and the graph store."""
