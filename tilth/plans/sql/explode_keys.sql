SELECT nodename, hour_key, hour_start FROM ${tree_keys}
