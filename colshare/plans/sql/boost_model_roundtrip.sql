SELECT model_id, objective, base_score, tree, node, party, feature, threshold, default_left, leaf_weight FROM tree_nodes
