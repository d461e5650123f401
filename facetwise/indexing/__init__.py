"""Build and maintain the search index by converting manifests and knowledge into embedded documents."""

# Composite key of an item (example pair, instruction, model or view). An item can have multiple documents.
ITEM_KEY = ["project_id", "doc_kind", "item_id"]

# Document kinds maintained by users, as opposed to those generated by a deployment.
KNOWLEDGE_KINDS = ("sql_pair", "instruction")
