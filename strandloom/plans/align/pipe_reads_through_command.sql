SELECT read_name, seq1, qual1, seq2, qual2 FROM split_mates
