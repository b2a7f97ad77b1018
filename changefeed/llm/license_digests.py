"""Digests of known licenses, as ``licenses.digest`` makes them, by SPDX identifier.

A license has several entries where its text is in use with different titles; one-line notices have their own.
"""

LICENSE_DIGESTS = {
    "25a274d52b3014d9bd64e0f3362fd279ac1655f163d5c518f6b9f6c43354802c": "0BSD",
    "036b5ff6d47b44974c624da95e5bf0ac7ddfe5030e41dfa7ff8ac0c1daa9f32b": "Apache-2.0",
    "6aa661403864282a4d084f1551e8149a5f1a7b5e8b05b6db8e1a8a28d0badc64": "Apache-2.0",
    "e7c5260ee7e187aa32deaf9fe84733b5dbe1dd1f3c36f232c49799c716b73570": "Apache-2.0",
    "f70a2718f78121f2da77cd6afbffffbd668d7c1fd36c85a3ef121e83cb5f48fe": "Apache-2.0",
    "08f1dc258c8f9e175155356aa1dd0dead8cfdec586bc1bb4c8b1452699a91702": "Artistic-1.0-Perl",
    "0f620179c12e01407eec6b732efccf61370f4e0d9d76dc35cbd7e8b446a976bb": "BSD-2-Clause",
    "19b6ca435909787c8a8e4780a371f6948bd35fa59233e56c219b84fd2da43e91": "BSD-2-Clause",
    "560c8d22b937f7f0cfaf09db1ed149078df7a31f79d98ffcbed1c44136a0a01e": "BSD-2-Clause",
    "5c176d7d235de8d6e4247af6382b33c2c620fa1f81255b4c59cbadfd094b5c8e": "BSD-2-Clause",
    "6e4b41ef83676398278c1d8b470269fa29740f5b87af72a01c7f1617be67a798": "BSD-2-Clause",
    "af5280fe5290abff6c81496b2430fa3ae4506a40df2cd4b45e8d5729e5615ac1": "BSD-2-Clause",
    "55e97f65dc6ccfa216d61d500854e4c1d1908f204b2506fad81e1bc52a7ce8a4": "BSD-3-Clause",
    "56019f5f5c0d604e8bf4a9a27846d8e414fce4864a7b43ac848ee4452b97957f": "BSD-3-Clause",
    "5ef744439bbfd1b6898258e3af95724cae282da6267a15f365bb38a46b7cc053": "BSD-3-Clause",
    "74ea59c7493ec7c075dd0057e42b0f7747912955b49947b741d19bfe2db400cd": "BSD-3-Clause",
    "b825864bb476bbd3a60c6c8bf1c5bdcbffaff9f3db8bb2cb42ad8dbd2dab395a": "BSD-3-Clause",
    "cda6be28edb0d4f65dd1eabad98af9d3b4e0ca8da39c73edb50c0cb4319cfa50": "BSD-3-Clause",
    "5fcf89bde8c0c2deb999f4cc626e1aebf90e80fdc5cd334dae008152ef4a1ded": "BSL-1.0",
    "de4b88a2c819a4661af54f735069ed878216da8b4992b919b84afa18cfc0e54c": "CC0-1.0",
    "f416312175fb5ff91a3e261e92c7c7bbb67fac12942bd339a60c8f95d1c6c974": "GFDL-1.2-only",
    "19cac36ea8529518168d682c289ece709d150829da6677b208325faa1b8904d6": "GFDL-1.3-only",
    "1515b5933db6b272c9708ddda2022a6314b460864e6b2f558746e9ecee1edd63": "GPL-1.0-only",
    "3702cb120574e872bcd6e7263adf5acfc6c8605d799b8f1ce40cc2de836d0a0e": "GPL-2.0-only",
    "1c5db3a9706da330620b6cba254c3d98d654fc625c04908e63e64d0ade6861e3": "GPL-3.0-only",
    "217da0747cec63a2e734185db11cbaa819bcd9e5b83cd12f812128fffe66e26a": "ISC",
    "23651ce8a73abaa8fad9143faad3fca843b5de6baf345008f65c453ea5685fb1": "ISC",
    "40e6eb51c3b409d93549806b55b249c261dab149d19b56cc163624f39a08b1db": "ISC",
    "78d12b012407f04494ad9447817157c702f9bc389600604ae4e0d6a025f6d32f": "ISC",
    "f172f90a892d869d5d840d5f4363218a9b21bdb1bd3925ba9c752d1660134fee": "ISC",
    "4401e0261a8caf4fd55eeb0e816fda06bbc9e4b2605767f5ffdf843a5c70e07e": "LGPL-2.0-only",
    "599d9303049b507aa89582ee08dd4ddaba298764648558e7bf8e78309807bfaa": "LGPL-2.1-only",
    "aae2b222477171fb64e298e7965e768a9a6f85320646b266c94399ac029d42be": "LGPL-3.0-only",
    "0cf21bdfd1964a97a8615e128534845826afbc887edc95aa5c925cbf64386b5c": "MIT",
    "35a446201226de6b27cfb7106d0f6c697f63bfeac2913dcf89024911e66ef164": "MIT",
    "6733127d88b7d3bd59c42da120690dbdff1e658acf3fa3e2448092079ad6999a": "MIT",
    "6ad3654379e72bbdf8478d5c90fb1e2525aba033fbe675e0ef2248aac67c0f6f": "MIT",
    "6c833965e9ca4cf8095655005226f24fe8bf7b1605dbe513204837a7371fa127": "MIT",
    "b23543d4a11ffce610d61d88cfdf9fbc43735587d253115c11639bd03b63dea3": "MIT",
    "a94c005c0a2b531052f4a2e8d297bb993dc070bc91f0b581c0943f4ce50e6770": "MPL-1.1",
    "f82071285728ca3ec7685ee9bc4acdae0b8267142a4d20b8f1805eabedb4a98a": "MPL-2.0",
    "7a4d92cdb11d254973a073803be1148a5402f1b2ca67808cdb3ef78b596102cd": "Unlicense",
    "1b8c5cd52eceb19ab0bc3cb40be110b1c0e7fa2671a3fe5866e59dd1502e69c7": "Zlib",
    "99618428d879198d4ae824db7ad07a9d0f9214f15429de52839cbe667713f21a": "Zlib",
}

# Digests of the words without the lines that start with a copyright mark.
LINE_DIGESTS = {
    "28de6b6f31af692f3276f4c7d7f809bc7d39d3206a71fe090d61d943447aabc6": "Apache-2.0",
    "5aee400278b51606c2353a854f7d936ffffe555bf9c67e56d5db376a76b63bb2": "CC-BY-4.0",
    "e34399ae0e957e9bb9b4a0e3f615d05722861801f4e0718f35cefc762c349a16": "CC-BY-NC-4.0",
    "93d46923eb6ad11fd3ecbfdcfd65c80f504fa9fa4b1ed210c6b418f0a6e9445e": "GPL-2.0-only",
    "37d45dc3b9135ed58bd277e14112dfea95629cda77a8d62cdb6bcd862e7b5bf5": "GPL-3.0-only",
    "00217f00b903e5911b513ea1f36a2aeb7b8999ee6622cd67b2e675f98285e541": "MIT",
    "123a3b9fdc300d1b6f077f74b288de15d7f2c5b0b3b11e89fd799b48bfad5940": "MIT",
}
