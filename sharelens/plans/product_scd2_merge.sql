WITH {{history}}
SELECT product_id, version, category, product_name, valid_from, valid_to, is_current FROM history
