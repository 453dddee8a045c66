VALUES (16000), (16001), (36000), (36001), (38360)
