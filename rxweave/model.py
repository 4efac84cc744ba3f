"""Graph data model: vertex types, edge kinds and table schemas."""

# Vertex types. Saved graphs store the ordinals; exports use the names.
DISEASE = 0
DRUG = 1
TYPE_NAMES = {DISEASE: "Disease", DRUG: "Drug"}

# Edge kinds: from a disease to a drug that treats it, and from a drug to one it interacts with.
TREATS = 1
INTERACTS = 2

VERTEX_SCHEMA = "id bigint, type int, code string"
EDGE_SCHEMA = "src bigint, dst bigint, kind int"
