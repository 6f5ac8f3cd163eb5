"""Jobs that prepare text for training language models: removing duplicates,
filtering, masking, tokenising, packing, searching and scoring documents."""
