VALUES (10000), (16000), (16001), (17000), (36000), (36001)
