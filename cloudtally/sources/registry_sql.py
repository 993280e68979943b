"""DuckDB reference SQL of the registry listings."""

ENROLLED_TENANTS = "SELECT model_id FROM tenant_registry WHERE is_enrolled"

REGISTRY_ALL_TENANTS = """
SELECT item.model_id.S AS model_id, COUNT(*) OVER () AS id_count FROM registry_items
WHERE item.model_id.S IS NOT NULL AND item.model_id.S <> ''
"""

REGISTRY_ENROLLED_TENANTS = """
SELECT item.model_id.S AS model_id, COUNT(*) OVER () AS id_count FROM registry_items
WHERE item.is_enrolled.BOOL AND item.model_id.S IS NOT NULL AND item.model_id.S <> ''
"""
