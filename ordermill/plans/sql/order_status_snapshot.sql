SELECT *, md5(order_id || '-' || valid_from::VARCHAR) AS version_id
FROM status_versions
