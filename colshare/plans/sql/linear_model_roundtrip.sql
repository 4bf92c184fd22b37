SELECT model_id, reg_type, sig_type, party, feature, weight FROM lr_models
