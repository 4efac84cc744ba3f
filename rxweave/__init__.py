"""Disease and drug graph analytics on Spark DataFrames."""

from rxweave.graph import Graph
from rxweave.model import DISEASE, DRUG, INTERACTS, TREATS

__all__ = ["DISEASE", "DRUG", "INTERACTS", "TREATS", "Graph"]
